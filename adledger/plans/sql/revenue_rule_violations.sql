-- revenue_rule_violations: what the query returns, in DuckDB SQL over the same tables.
SELECT * FROM (
  SELECT user_id, event_type, product_id, event_timestamp, revenue,
         CASE WHEN revenue IS NULL THEN 'missing_revenue'
              WHEN event_type = 'click' AND (revenue < 0.01 OR revenue > 1.50) THEN 'click_out_of_range'
              WHEN (event_type IS NULL OR event_type <> 'click') AND revenue <> 0.0 THEN 'nonclick_revenue'
         END AS rule
  FROM event_history) WHERE rule IS NOT NULL
