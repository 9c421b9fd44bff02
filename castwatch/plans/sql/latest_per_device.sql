WITH coll_keys AS (SELECT id, min(created_on) AS created_on FROM metric_docs GROUP BY id),
coll AS (SELECT DISTINCT m.id, m.created_on, m.load_id, m.json_document FROM metric_docs m JOIN coll_keys k ON m.id = k.id AND m.created_on = k.created_on),
src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM (SELECT * FROM coll WHERE created_on >= (now() - INTERVAL 10 SECOND))),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
m AS (SELECT *, CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine FROM docs),
mx AS (SELECT id_machine, max(created_on) AS created_on FROM m WHERE id_machine IS NOT NULL GROUP BY id_machine),
latest AS (SELECT m.* FROM m JOIN mx ON m.id_machine = mx.id_machine AND m.created_on = mx.created_on)
SELECT id, id_machine, (created_on AT TIME ZONE 'UTC') AS created_on FROM latest
