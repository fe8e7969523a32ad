-- reach_by_frequency: what the query returns, in DuckDB SQL over the same tables.
WITH per_user AS (
  SELECT user_id, product_id, count(*) FILTER (WHERE event_type = 'impression') AS frequency,
         count(*) FILTER (WHERE event_type = 'click') AS clicks,
         count(*) FILTER (WHERE event_type = 'conversion') AS conversions
  FROM event_history WHERE user_id IS NOT NULL GROUP BY ALL
), reached AS (SELECT * FROM per_user WHERE frequency > 0)
SELECT product_id, frequency, count(*) AS users,
       (SELECT count(*) FROM reached m WHERE m.product_id IS NOT DISTINCT FROM r.product_id AND m.frequency >= r.frequency) AS users_or_more,
       CAST(sum(clicks) AS BIGINT) AS clicks, CAST(sum(conversions) AS BIGINT) AS conversions,
       sum(clicks) / (count(*) * frequency) AS ctr
FROM reached r GROUP BY product_id, frequency
