WITH coll_keys AS (SELECT id, min(created_on) AS created_on FROM metric_docs GROUP BY id),
coll AS (SELECT DISTINCT m.id, m.created_on, m.load_id, m.json_document FROM metric_docs m JOIN coll_keys k ON m.id = k.id AND m.created_on = k.created_on),
src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM coll),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
t AS (SELECT DISTINCT CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine, created_on FROM docs),
g AS (SELECT id_machine, lag(created_on) OVER (PARTITION BY id_machine ORDER BY created_on) AS gap_start, created_on AS gap_end FROM t WHERE id_machine IS NOT NULL)
SELECT id_machine, (gap_start AT TIME ZONE 'UTC') AS gap_start, (gap_end AT TIME ZONE 'UTC') AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds FROM g WHERE gap_start IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) > 10000000
