-- user_sessions: what the query returns, in DuckDB SQL over the same tables.
WITH b AS (SELECT user_id, event_type, event_timestamp, revenue FROM event_history
           WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
l AS (SELECT *, lag(event_timestamp) OVER (PARTITION BY user_id ORDER BY event_timestamp) AS prev FROM b),
f AS (SELECT *, CASE WHEN prev IS NULL OR event_timestamp - prev > INTERVAL 30 MINUTES THEN 1 ELSE 0 END AS starts FROM l),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY event_timestamp
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM f)
SELECT user_id, min(event_timestamp) AS session_start,
       max(event_timestamp) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       sum(revenue) AS revenue
FROM s GROUP BY user_id, session
