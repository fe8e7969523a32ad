-- timeline_version_debt: what the query returns, in DuckDB SQL over the same tables.
WITH m AS (
  SELECT row_key, cell_ts,
         cell_ts < max(cell_ts) OVER (PARTITION BY row_key, family, qualifier) AS hidden,
         CAST(cell_ts AT TIME ZONE 'UTC' AS DATE) AS day
  FROM timeline_snapshot)
SELECT day, count(*) AS versions, count(*) FILTER (WHERE hidden) AS hidden_versions,
       count(DISTINCT row_key) AS keys_written
FROM m GROUP BY day
