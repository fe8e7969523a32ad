-- flagship_recent_events: what the query returns, in DuckDB SQL over the same tables.
WITH ad AS (
  SELECT CAST(event_id AS VARCHAR) AS event_id,
         'user_' || CAST(user_id AS VARCHAR) AS user_id,
         CASE event_type WHEN 'view' THEN 'impression' WHEN 'purchase' THEN 'conversion' ELSE event_type END AS event_type,
         CASE WHEN TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) IS NOT NULL
              THEN 'PROD-' || chr(65 + CAST(((TRY_CAST(json_extract_string(props, '$.k') AS BIGINT) % 5) + 5) % 5 AS INTEGER)) END AS product_id,
         epoch_us(ts) / 1e6 AS event_timestamp,
         CASE WHEN event_type = 'click' THEN value ELSE 0.0 END AS revenue
  FROM events WHERE ts IS NOT NULL),
keyed AS (
  SELECT *, coalesce(user_id, 'None') || '#' ||
            CAST(32503680000000 - CAST(trunc(event_timestamp * 1000) AS BIGINT) AS VARCHAR) AS row_key
  FROM ad),
won AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (
    PARTITION BY row_key ORDER BY event_timestamp DESC, event_id DESC NULLS LAST,
    event_type DESC NULLS LAST, product_id DESC NULLS LAST, revenue DESC NULLS LAST) = 1)
SELECT coalesce(user_id, 'None') AS user_id,
       CAST(row_number() OVER (PARTITION BY coalesce(user_id, 'None') ORDER BY row_key) AS INTEGER) AS pos,
       row_key, coalesce(event_type, 'None') AS event_type, coalesce(product_id, 'None') AS product_id,
       coalesce(CAST(revenue AS VARCHAR), 'None') AS revenue
FROM won QUALIFY pos <= 5
