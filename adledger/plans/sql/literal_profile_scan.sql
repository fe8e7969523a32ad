-- literal_profile_scan: what the query returns, in DuckDB SQL over the same tables.
WITH f AS (
SELECT row_key, regexp_extract(row_key, '^(.*)#', 1) AS user_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'event_type') AS event_type,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'product_id') AS product_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'revenue') AS revenue
FROM timeline_snapshot GROUP BY row_key
),
r AS (SELECT request_id, user_id, user_id || '#' AS start_key FROM lookup_requests
      WHERE user_id IS NOT NULL AND user_id <> '')
SELECT request_id, user_id, pos, row_key, event_type, product_id, revenue, starts_with(row_key, start_key) AS own
FROM (SELECT r.request_id, r.user_id, r.start_key, f.row_key, f.event_type, f.product_id, f.revenue,
             CAST(row_number() OVER (PARTITION BY r.request_id ORDER BY f.row_key) AS INTEGER) AS pos
      FROM r JOIN f ON f.row_key >= r.start_key)
WHERE pos <= 5
