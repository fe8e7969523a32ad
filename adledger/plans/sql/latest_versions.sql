-- latest_versions: what the query returns, in DuckDB SQL over the same tables.
SELECT row_key, family, qualifier, arg_max(value, cell_ts) AS value, max(cell_ts) AS cell_ts
FROM timeline_snapshot GROUP BY ALL
