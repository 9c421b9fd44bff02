WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM device_docs),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
x AS (SELECT id, coalesce(CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(j, '$._id."$oid"') END, CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN json_extract_string(j, '$._id') END) AS object_id FROM docs)
SELECT id, object_id, coalesce(object_id = id, false) AS consistent FROM x
