-- user_activity_summary: what the query returns, in DuckDB SQL over the same tables.
SELECT user_id, count(*) AS rows,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
       count(*) FILTER (WHERE event_type IS NULL OR event_type NOT IN ('impression', 'click', 'conversion')) AS other_types,
       sum(revenue) AS revenue, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM event_history WHERE user_id IS NOT NULL GROUP BY user_id
