-- click_through_rate_by_product: what the query returns, in DuckDB SQL over the same tables.
SELECT product_id, impressions, clicks, conversions,
       CASE WHEN impressions > 0 THEN clicks / impressions END AS ctr,
       CASE WHEN clicks > 0 THEN conversions / clicks END AS cvr
FROM (SELECT product_id,
             count(*) FILTER (WHERE event_type = 'impression') AS impressions,
             count(*) FILTER (WHERE event_type = 'click') AS clicks,
             count(*) FILTER (WHERE event_type = 'conversion') AS conversions
      FROM event_history GROUP BY product_id)
