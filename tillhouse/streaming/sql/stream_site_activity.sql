SELECT date_trunc('hour', ts) AS hour_start,
       coalesce(event_type, 'unknown') AS event_type,
       count(*) AS event_count,
       count(DISTINCT user_id) AS visitors
FROM (SELECT DISTINCT event_id, ts, user_id, event_type FROM events WHERE ts IS NOT NULL)
GROUP BY ALL
