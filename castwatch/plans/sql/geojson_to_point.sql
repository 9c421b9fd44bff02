WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM device_docs),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src)
SELECT id, CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine, CASE WHEN (CASE WHEN json_type(j, '$.geometry.type') = 'VARCHAR' THEN json_extract_string(j, '$.geometry.type') END = 'Point' AND json_type(j, '$.geometry.coordinates') = 'ARRAY' AND json_array_length(j, '$.geometry.coordinates') = 2 AND (CASE WHEN json_type(j, '$.geometry.coordinates[0]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.geometry.coordinates[0]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.geometry.coordinates[0]') AS DOUBLE) END WHEN json_type(j, '$.geometry.coordinates[0]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.geometry.coordinates[0]') AS DOUBLE) END) IS NOT NULL AND (CASE WHEN json_type(j, '$.geometry.coordinates[1]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.geometry.coordinates[1]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.geometry.coordinates[1]') AS DOUBLE) END WHEN json_type(j, '$.geometry.coordinates[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.geometry.coordinates[1]') AS DOUBLE) END) IS NOT NULL) THEN CASE WHEN json_type(j, '$.geometry.coordinates[0]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.geometry.coordinates[0]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.geometry.coordinates[0]') AS DOUBLE) END WHEN json_type(j, '$.geometry.coordinates[0]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.geometry.coordinates[0]') AS DOUBLE) END END AS lon, CASE WHEN (CASE WHEN json_type(j, '$.geometry.type') = 'VARCHAR' THEN json_extract_string(j, '$.geometry.type') END = 'Point' AND json_type(j, '$.geometry.coordinates') = 'ARRAY' AND json_array_length(j, '$.geometry.coordinates') = 2 AND (CASE WHEN json_type(j, '$.geometry.coordinates[0]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.geometry.coordinates[0]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.geometry.coordinates[0]') AS DOUBLE) END WHEN json_type(j, '$.geometry.coordinates[0]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.geometry.coordinates[0]') AS DOUBLE) END) IS NOT NULL AND (CASE WHEN json_type(j, '$.geometry.coordinates[1]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.geometry.coordinates[1]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.geometry.coordinates[1]') AS DOUBLE) END WHEN json_type(j, '$.geometry.coordinates[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.geometry.coordinates[1]') AS DOUBLE) END) IS NOT NULL) THEN CASE WHEN json_type(j, '$.geometry.coordinates[1]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.geometry.coordinates[1]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.geometry.coordinates[1]') AS DOUBLE) END WHEN json_type(j, '$.geometry.coordinates[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.geometry.coordinates[1]') AS DOUBLE) END END AS lat FROM docs
