-- lookup_profiles: what the query returns, in DuckDB SQL over the same tables.
WITH p AS (
SELECT user_id, CAST(count(*) AS INTEGER) AS event_count,
       list(struct_pack(row_key := row_key, event_type := event_type, product_id := product_id, revenue := revenue)
            ORDER BY pos) AS recent_events
FROM (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY row_key) AS pos,
             row_key, event_type, product_id, revenue
      FROM (
SELECT row_key, regexp_extract(row_key, '^(.*)#', 1) AS user_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'event_type') AS event_type,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'product_id') AS product_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'revenue') AS revenue
FROM timeline_snapshot GROUP BY row_key
) QUALIFY pos <= 5)
GROUP BY user_id
)
SELECT q.request_id, q.received_at, q.user_id,
       CAST(CASE WHEN q.user_id IS NULL OR q.user_id = '' THEN 400
                 WHEN p.user_id IS NULL THEN 404 ELSE 200 END AS INTEGER) AS status,
       CAST(coalesce(p.event_count, 0) AS INTEGER) AS event_count,
       coalesce(p.recent_events,
                CAST([] AS STRUCT(row_key VARCHAR, event_type VARCHAR, product_id VARCHAR, revenue VARCHAR)[])) AS recent_events
FROM lookup_requests q LEFT JOIN p ON q.user_id = p.user_id AND q.user_id <> ''
