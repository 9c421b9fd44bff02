WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM (SELECT * FROM metric_docs WHERE created_on >= (now() - INTERVAL 10 SECOND))),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
m AS (SELECT CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine, created_on FROM docs)
SELECT id_machine, (max(created_on) AT TIME ZONE 'UTC') AS last_seen FROM m WHERE id_machine IS NOT NULL GROUP BY id_machine
