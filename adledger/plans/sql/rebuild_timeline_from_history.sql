-- rebuild_timeline_from_history: what the query returns, in DuckDB SQL over the same tables.
WITH k AS (
  SELECT coalesce(user_id, 'None') AS u, event_timestamp, event_type, product_id, revenue,
         coalesce(user_id, 'None') || '#' ||
         CAST(32503680000000 - CAST(trunc(epoch_us(event_timestamp) / 1000.0) AS BIGINT) AS VARCHAR) AS row_key
  FROM event_history WHERE event_timestamp IS NOT NULL)
SELECT row_key, u AS user_id, coalesce(event_type, 'None') AS event_type, coalesce(product_id, 'None') AS product_id,
       CASE WHEN revenue IS NULL THEN 'None' ELSE CAST(revenue AS VARCHAR) END AS revenue, versions
FROM (SELECT *, count(*) OVER (PARTITION BY row_key) AS versions,
             row_number() OVER (PARTITION BY row_key ORDER BY event_timestamp DESC NULLS LAST,
               event_type DESC NULLS LAST, product_id DESC NULLS LAST, revenue DESC NULLS LAST) AS rn
      FROM k) WHERE rn = 1
