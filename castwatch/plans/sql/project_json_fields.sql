WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM device_docs),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src)
SELECT id, CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine, CASE WHEN json_type(j, '$.country') = 'VARCHAR' THEN json_extract_string(j, '$.country') END AS country, CASE WHEN json_type(j, '$.state') = 'VARCHAR' THEN json_extract_string(j, '$.state') END AS state, CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city FROM docs
