-- daily_reach_by_product: what the query returns, in DuckDB SQL over the same tables.
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, product_id, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions
FROM event_history WHERE event_timestamp IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
