-- anomalous_timeline_keys: what the query returns, in DuckDB SQL over the same tables.
WITH k AS (SELECT DISTINCT row_key FROM timeline_snapshot),
p AS (SELECT row_key, regexp_extract(row_key, '^(.*)#', 1) AS u, regexp_extract(row_key, '#([^#]*)$', 1) AS n FROM k),
q AS (SELECT *, CASE WHEN regexp_full_match(n, '-?[0-9]+') THEN TRY_CAST(n AS HUGEINT) END AS num FROM p),
r AS (SELECT row_key, u AS user_id, list_filter([
        CASE WHEN u = 'None' THEN 'no_user' END,
        CASE WHEN u <> 'None' AND NOT regexp_full_match(u, 'user_[0-9]+') THEN 'non_canonical_user' END,
        CASE WHEN starts_with(n, '-') THEN 'negative_time' END,
        CASE WHEN num IS NOT NULL AND (32503680000000 - num < 946684800000 OR 32503680000000 - num >= 4102444800000)
             THEN 'far_time' END], lambda x: x IS NOT NULL) AS reasons FROM q)
SELECT row_key, user_id, list_sort(reasons) AS reasons FROM r WHERE len(reasons) > 0
