-- flatten_cells: what the query returns, in DuckDB SQL over the same tables.
SELECT row_key, regexp_extract(row_key, '^(.*)#', 1) AS user_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'event_type') AS event_type,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'product_id') AS product_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'revenue') AS revenue
FROM timeline_snapshot GROUP BY row_key
