SELECT DISTINCT ON (user_id) user_id, event_id, ts, event_type, value, props
FROM events WHERE user_id IS NOT NULL
ORDER BY user_id, ts DESC NULLS LAST, event_id DESC NULLS LAST, value DESC NULLS LAST,
         event_type DESC NULLS LAST, props DESC NULLS LAST
