-- rolling_revenue_7d: what the query returns, in DuckDB SQL over the same tables.
WITH d AS (
  SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, product_id, sum(revenue) AS r, count(*) AS c FROM event_history
  WHERE event_timestamp IS NOT NULL AND event_type = 'click' AND revenue IS NOT NULL GROUP BY ALL)
SELECT day, product_id, r AS revenue_1d,
       sum(r) OVER w AS revenue_7d, sum(c) OVER w AS clicks_7d
FROM d WINDOW w AS (PARTITION BY product_id ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
