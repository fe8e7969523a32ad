-- last_click_attribution: what the query returns, in DuckDB SQL over the same tables.
WITH b AS (SELECT * FROM event_history
           WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_timestamp IS NOT NULL),
conv AS (SELECT user_id, product_id, event_timestamp AS conversion_ts, row_number() OVER () AS cid
         FROM b WHERE event_type = 'conversion'),
cl AS (SELECT user_id, product_id, event_timestamp AS click_ts, revenue FROM b WHERE event_type = 'click'),
m AS (SELECT conv.*, cl.click_ts, cl.revenue,
             row_number() OVER (PARTITION BY cid ORDER BY cl.click_ts DESC NULLS LAST, cl.revenue DESC NULLS LAST) AS rn
      FROM conv LEFT JOIN cl ON conv.user_id = cl.user_id AND conv.product_id = cl.product_id
        AND cl.click_ts <= conv.conversion_ts AND cl.click_ts >= conv.conversion_ts - INTERVAL 7 DAYS)
SELECT user_id, product_id, conversion_ts, click_ts, revenue AS click_revenue, click_ts IS NOT NULL AS attributed
FROM m WHERE rn = 1
