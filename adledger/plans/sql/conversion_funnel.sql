-- conversion_funnel: what the query returns, in DuckDB SQL over the same tables.
WITH e AS (SELECT DISTINCT user_id, product_id, event_type, event_timestamp AS t FROM event_history
           WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
saw AS (SELECT user_id, product_id, min(t) AS t1 FROM e WHERE event_type = 'impression' GROUP BY ALL),
clicked AS (SELECT s.user_id, s.product_id, any_value(t1) AS t1, min(e.t) AS t2
            FROM saw s LEFT JOIN e ON e.user_id = s.user_id AND e.product_id IS NOT DISTINCT FROM s.product_id
                                  AND e.event_type = 'click' AND e.t >= s.t1 GROUP BY ALL),
converted AS (SELECT c.user_id, c.product_id, any_value(t1) AS t1, any_value(t2) AS t2, min(e.t) AS t3
              FROM clicked c LEFT JOIN e ON e.user_id = c.user_id AND e.product_id IS NOT DISTINCT FROM c.product_id
                                        AND e.event_type = 'conversion' AND e.t >= c.t2 GROUP BY ALL)
SELECT product_id, count(t1) AS saw, count(t2) AS clicked, count(t3) AS converted,
       median((epoch_us(t2) - epoch_us(t1)) / 1e6) AS median_to_click,
       median((epoch_us(t3) - epoch_us(t2)) / 1e6) AS median_to_conversion
FROM converted GROUP BY product_id
