-- most_requested_users: what the query returns, in DuckDB SQL over the same tables.
WITH c AS (SELECT user_id, count(*) AS requests FROM lookup_requests
           WHERE user_id IS NOT NULL AND user_id <> '' GROUP BY user_id),
t AS (SELECT CAST(row_number() OVER (ORDER BY requests DESC, user_id) AS INTEGER) AS rank, user_id, requests
      FROM c QUALIFY rank <= 10)
SELECT rank, user_id, requests,
       EXISTS (SELECT 1 FROM (
SELECT row_key, regexp_extract(row_key, '^(.*)#', 1) AS user_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'event_type') AS event_type,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'product_id') AS product_id,
       first(value ORDER BY cell_ts DESC, family DESC) FILTER (WHERE qualifier = 'revenue') AS revenue
FROM timeline_snapshot GROUP BY row_key
) f WHERE f.user_id = t.user_id) AS found
FROM t
