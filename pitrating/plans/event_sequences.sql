WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
followed AS (
  SELECT a.user_id, a.ts AS t1, b.ts AS t2, c.ts AS t3, d.ts AS t4
  FROM (SELECT * FROM e WHERE event_type = $steps[1]) a
  ASOF LEFT JOIN (SELECT * FROM e WHERE event_type = $steps[2]) b ON b.user_id = a.user_id AND a.ts < b.ts
  ASOF LEFT JOIN (SELECT * FROM e WHERE event_type = $steps[3]) c ON c.user_id = a.user_id AND b.ts < c.ts
  ASOF LEFT JOIN (SELECT * FROM e WHERE event_type = $steps[4]) d ON d.user_id = a.user_id AND c.ts < d.ts
), reached AS (
  SELECT user_id, t1, CASE WHEN t4 - t1 <= $within THEN 4 WHEN t3 - t1 <= $within THEN 3 WHEN t2 - t1 <= $within THEN 2 ELSE 1 END AS steps,
         [t1, t2, t3, t4] AS times
  FROM followed
)
SELECT DISTINCT ON (user_id) user_id, CAST(steps AS INTEGER) AS steps, t1 AS started_at, times[steps] AS reached_at, $steps[steps + 1] AS stopped_before
FROM reached ORDER BY user_id, steps DESC, t1
