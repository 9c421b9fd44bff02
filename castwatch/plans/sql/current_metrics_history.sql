WITH coll_keys AS (SELECT id, min(created_on) AS created_on FROM metric_docs GROUP BY id),
coll AS (SELECT DISTINCT m.id, m.created_on, m.load_id, m.json_document FROM metric_docs m JOIN coll_keys k ON m.id = k.id AND m.created_on = k.created_on),
src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM coll),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
m AS (SELECT id, created_on, CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine FROM docs),
bounds AS (SELECT time_bucket(INTERVAL 1 MINUTE, min(created_on), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS lo, max(created_on) AS hi FROM m),
minutes AS (SELECT unnest(generate_series(lo, hi + INTERVAL 1 MINUTE, INTERVAL 1 MINUTE)) AS as_of FROM bounds),
cand AS (SELECT minutes.as_of, m.* FROM minutes JOIN m ON m.created_on >= minutes.as_of - INTERVAL 10 SECOND AND m.created_on <= minutes.as_of WHERE m.id_machine IS NOT NULL),
mx AS (SELECT as_of, id_machine, max(created_on) AS created_on FROM cand GROUP BY ALL)
SELECT (c.as_of AT TIME ZONE 'UTC') AS as_of, c.id, c.id_machine, (c.created_on AT TIME ZONE 'UTC') AS created_on FROM cand c JOIN mx USING (as_of, id_machine, created_on)
