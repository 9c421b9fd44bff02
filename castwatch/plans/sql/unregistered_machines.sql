WITH coll_keys AS (SELECT id, min(created_on) AS created_on FROM metric_docs GROUP BY id),
coll AS (SELECT DISTINCT m.id, m.created_on, m.load_id, m.json_document FROM metric_docs m JOIN coll_keys k ON m.id = k.id AND m.created_on = k.created_on),
src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM coll),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
dsrc AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM device_docs),
dev AS (SELECT DISTINCT CASE WHEN json_type(j0, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j0, '$.id_machine') END AS id_machine FROM dsrc WHERE json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0)))),
m AS (SELECT CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine, created_on FROM docs)
SELECT id_machine, count(*) AS readings, (min(created_on) AT TIME ZONE 'UTC') AS first_seen, (max(created_on) AT TIME ZONE 'UTC') AS last_seen FROM m WHERE id_machine IS NOT NULL AND id_machine NOT IN (SELECT id_machine FROM dev WHERE id_machine IS NOT NULL) GROUP BY id_machine
