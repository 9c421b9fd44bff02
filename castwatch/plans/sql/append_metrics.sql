WITH coll_keys AS (SELECT id, min(created_on) AS created_on FROM metric_docs GROUP BY id),
coll AS (SELECT DISTINCT m.id, m.created_on, m.load_id, m.json_document FROM metric_docs m JOIN coll_keys k ON m.id = k.id AND m.created_on = k.created_on),
src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM coll),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src)
SELECT id, (created_on AT TIME ZONE 'UTC') AS created_on, load_id, CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine, CAST(floor(epoch_us(created_on) / 60000000) * 60 AS BIGINT) AS time_bucket, json_document FROM docs
