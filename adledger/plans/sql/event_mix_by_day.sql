-- event_mix_by_day: what the query returns, in DuckDB SQL over the same tables.
SELECT day, event_type, events, events / sum(events) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(event_timestamp AT TIME ZONE 'UTC' AS DATE) AS day, event_type, count(*) AS events
      FROM event_history WHERE event_timestamp IS NOT NULL GROUP BY ALL)
