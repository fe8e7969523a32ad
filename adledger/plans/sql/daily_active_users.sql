-- daily_active_users: what the query returns, in DuckDB SQL over the same tables.
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT user_id) AS active_users, count(*) AS events
FROM event_history WHERE event_timestamp IS NOT NULL GROUP BY ALL
