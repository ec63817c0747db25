WITH ev AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
p AS (SELECT user_id, ts AS purchase_ts, max(event_id) AS purchase_id FROM ev
      WHERE event_type = 'purchase' GROUP BY user_id, ts)
SELECT ev.event_id, ev.user_id, ev.ts, p.purchase_id AS last_purchase_id, p.purchase_ts AS last_purchase_ts
FROM ev ASOF LEFT JOIN p ON p.user_id = ev.user_id AND p.purchase_ts <= ev.ts
