WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM metric_docs),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
p AS (SELECT id, created_on, CASE WHEN j IS NULL THEN 'malformed' WHEN coalesce(CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(j, '$._id."$oid"') END, CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN json_extract_string(j, '$._id') END) IS NULL OR coalesce(CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(j, '$._id."$oid"') END, CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN json_extract_string(j, '$._id') END) <> id THEN 'id_mismatch' END AS problem FROM docs)
SELECT DISTINCT id, (created_on AT TIME ZONE 'UTC') AS created_on, problem FROM p WHERE problem IS NOT NULL
