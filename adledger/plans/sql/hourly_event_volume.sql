-- hourly_event_volume: what the query returns, in DuckDB SQL over the same tables.
SELECT date_trunc('hour', event_timestamp AT TIME ZONE 'UTC') AS hour, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'impression') AS impressions,
       count(*) FILTER (WHERE event_type = 'click') AS clicks,
       count(*) FILTER (WHERE event_type = 'conversion') AS conversions,
       count(DISTINCT user_id) AS users
FROM event_history WHERE event_timestamp IS NOT NULL GROUP BY ALL
