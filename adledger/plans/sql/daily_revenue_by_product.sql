-- daily_revenue_by_product: what the query returns, in DuckDB SQL over the same tables.
SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, product_id, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'click') AS clicks, sum(revenue) AS revenue
FROM event_history WHERE event_timestamp IS NOT NULL GROUP BY ALL
