WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM metric_docs),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src)
SELECT 'cast_bar_temperature' AS sensor, count_if(CASE WHEN json_type(j, '$.cast_bar_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_bar_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_bar_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_bar_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_bar_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.cast_bar_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_bar_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_bar_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_bar_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_bar_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.cast_bar_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_bar_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_bar_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_bar_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_bar_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.cast_bar_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_bar_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_bar_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_bar_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_bar_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.cast_bar_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_bar_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_bar_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_bar_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_bar_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'solube_oil_temperature' AS sensor, count_if(CASE WHEN json_type(j, '$.solube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.solube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.solube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.solube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.solube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.solube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.solube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.solube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.solube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.solube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.solube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.solube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.solube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.solube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.solube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.solube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.solube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.solube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.solube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.solube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.solube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.solube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.solube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.solube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.solube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'casting_water_temprature' AS sensor, count_if(CASE WHEN json_type(j, '$.casting_water_temprature') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_water_temprature') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_water_temprature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_water_temprature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_water_temprature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.casting_water_temprature') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_water_temprature') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_water_temprature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_water_temprature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_water_temprature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.casting_water_temprature') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_water_temprature') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_water_temprature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_water_temprature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_water_temprature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.casting_water_temprature') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_water_temprature') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_water_temprature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_water_temprature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_water_temprature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.casting_water_temprature') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_water_temprature') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_water_temprature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_water_temprature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_water_temprature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'flue_gaz_temperature' AS sensor, count_if(CASE WHEN json_type(j, '$.flue_gaz_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.flue_gaz_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.flue_gaz_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.flue_gaz_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.flue_gaz_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.flue_gaz_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.flue_gaz_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.flue_gaz_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.flue_gaz_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.flue_gaz_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.flue_gaz_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.flue_gaz_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.flue_gaz_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.flue_gaz_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.flue_gaz_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.flue_gaz_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.flue_gaz_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.flue_gaz_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.flue_gaz_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.flue_gaz_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.flue_gaz_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.flue_gaz_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.flue_gaz_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.flue_gaz_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.flue_gaz_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'iron_fe' AS sensor, count_if(CASE WHEN json_type(j, '$.iron_fe') IS NULL THEN 'absent' WHEN json_type(j, '$.iron_fe') = 'NULL' THEN 'null' WHEN json_type(j, '$.iron_fe') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.iron_fe') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.iron_fe'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.iron_fe') IS NULL THEN 'absent' WHEN json_type(j, '$.iron_fe') = 'NULL' THEN 'null' WHEN json_type(j, '$.iron_fe') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.iron_fe') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.iron_fe'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.iron_fe') IS NULL THEN 'absent' WHEN json_type(j, '$.iron_fe') = 'NULL' THEN 'null' WHEN json_type(j, '$.iron_fe') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.iron_fe') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.iron_fe'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.iron_fe') IS NULL THEN 'absent' WHEN json_type(j, '$.iron_fe') = 'NULL' THEN 'null' WHEN json_type(j, '$.iron_fe') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.iron_fe') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.iron_fe'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.iron_fe') IS NULL THEN 'absent' WHEN json_type(j, '$.iron_fe') = 'NULL' THEN 'null' WHEN json_type(j, '$.iron_fe') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.iron_fe') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.iron_fe'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'mill_rpm' AS sensor, count_if(CASE WHEN json_type(j, '$.mill_rpm') IS NULL THEN 'absent' WHEN json_type(j, '$.mill_rpm') = 'NULL' THEN 'null' WHEN json_type(j, '$.mill_rpm') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.mill_rpm') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.mill_rpm'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.mill_rpm') IS NULL THEN 'absent' WHEN json_type(j, '$.mill_rpm') = 'NULL' THEN 'null' WHEN json_type(j, '$.mill_rpm') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.mill_rpm') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.mill_rpm'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.mill_rpm') IS NULL THEN 'absent' WHEN json_type(j, '$.mill_rpm') = 'NULL' THEN 'null' WHEN json_type(j, '$.mill_rpm') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.mill_rpm') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.mill_rpm'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.mill_rpm') IS NULL THEN 'absent' WHEN json_type(j, '$.mill_rpm') = 'NULL' THEN 'null' WHEN json_type(j, '$.mill_rpm') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.mill_rpm') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.mill_rpm'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.mill_rpm') IS NULL THEN 'absent' WHEN json_type(j, '$.mill_rpm') = 'NULL' THEN 'null' WHEN json_type(j, '$.mill_rpm') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.mill_rpm') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.mill_rpm'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'cathode_voltage' AS sensor, count_if(CASE WHEN json_type(j, '$.cathode_voltage') IS NULL THEN 'absent' WHEN json_type(j, '$.cathode_voltage') = 'NULL' THEN 'null' WHEN json_type(j, '$.cathode_voltage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cathode_voltage') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cathode_voltage'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.cathode_voltage') IS NULL THEN 'absent' WHEN json_type(j, '$.cathode_voltage') = 'NULL' THEN 'null' WHEN json_type(j, '$.cathode_voltage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cathode_voltage') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cathode_voltage'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.cathode_voltage') IS NULL THEN 'absent' WHEN json_type(j, '$.cathode_voltage') = 'NULL' THEN 'null' WHEN json_type(j, '$.cathode_voltage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cathode_voltage') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cathode_voltage'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.cathode_voltage') IS NULL THEN 'absent' WHEN json_type(j, '$.cathode_voltage') = 'NULL' THEN 'null' WHEN json_type(j, '$.cathode_voltage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cathode_voltage') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cathode_voltage'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.cathode_voltage') IS NULL THEN 'absent' WHEN json_type(j, '$.cathode_voltage') = 'NULL' THEN 'null' WHEN json_type(j, '$.cathode_voltage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cathode_voltage') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cathode_voltage'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'casting_rate' AS sensor, count_if(CASE WHEN json_type(j, '$.casting_rate') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_rate') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_rate') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_rate') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_rate'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.casting_rate') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_rate') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_rate') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_rate') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_rate'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.casting_rate') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_rate') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_rate') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_rate') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_rate'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.casting_rate') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_rate') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_rate') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_rate') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_rate'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.casting_rate') IS NULL THEN 'absent' WHEN json_type(j, '$.casting_rate') = 'NULL' THEN 'null' WHEN json_type(j, '$.casting_rate') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.casting_rate') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.casting_rate'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'silicon_si' AS sensor, count_if(CASE WHEN json_type(j, '$.silicon_si') IS NULL THEN 'absent' WHEN json_type(j, '$.silicon_si') = 'NULL' THEN 'null' WHEN json_type(j, '$.silicon_si') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.silicon_si') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.silicon_si'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.silicon_si') IS NULL THEN 'absent' WHEN json_type(j, '$.silicon_si') = 'NULL' THEN 'null' WHEN json_type(j, '$.silicon_si') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.silicon_si') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.silicon_si'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.silicon_si') IS NULL THEN 'absent' WHEN json_type(j, '$.silicon_si') = 'NULL' THEN 'null' WHEN json_type(j, '$.silicon_si') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.silicon_si') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.silicon_si'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.silicon_si') IS NULL THEN 'absent' WHEN json_type(j, '$.silicon_si') = 'NULL' THEN 'null' WHEN json_type(j, '$.silicon_si') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.silicon_si') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.silicon_si'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.silicon_si') IS NULL THEN 'absent' WHEN json_type(j, '$.silicon_si') = 'NULL' THEN 'null' WHEN json_type(j, '$.silicon_si') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.silicon_si') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.silicon_si'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'ambient_temperature' AS sensor, count_if(CASE WHEN json_type(j, '$.ambient_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.ambient_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.ambient_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.ambient_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ambient_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.ambient_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.ambient_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.ambient_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.ambient_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ambient_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.ambient_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.ambient_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.ambient_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.ambient_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ambient_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.ambient_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.ambient_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.ambient_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.ambient_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ambient_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.ambient_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.ambient_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.ambient_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.ambient_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ambient_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'lube_oil_temperature' AS sensor, count_if(CASE WHEN json_type(j, '$.lube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.lube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.lube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.lube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.lube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.lube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.lube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.lube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.lube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.lube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.lube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.lube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.lube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.lube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.lube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.lube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.lube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.lube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.lube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.lube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.lube_oil_temperature') IS NULL THEN 'absent' WHEN json_type(j, '$.lube_oil_temperature') = 'NULL' THEN 'null' WHEN json_type(j, '$.lube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.lube_oil_temperature') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.lube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
UNION ALL
SELECT 'cast_wheel_speed' AS sensor, count_if(CASE WHEN json_type(j, '$.cast_wheel_speed') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_wheel_speed') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_wheel_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_wheel_speed') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_wheel_speed'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'number') AS numbers, count_if(CASE WHEN json_type(j, '$.cast_wheel_speed') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_wheel_speed') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_wheel_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_wheel_speed') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_wheel_speed'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'numeric_text') AS numeric_text, count_if(CASE WHEN json_type(j, '$.cast_wheel_speed') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_wheel_speed') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_wheel_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_wheel_speed') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_wheel_speed'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'null') AS nulls, count_if(CASE WHEN json_type(j, '$.cast_wheel_speed') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_wheel_speed') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_wheel_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_wheel_speed') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_wheel_speed'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'absent') AS absent, count_if(CASE WHEN json_type(j, '$.cast_wheel_speed') IS NULL THEN 'absent' WHEN json_type(j, '$.cast_wheel_speed') = 'NULL' THEN 'null' WHEN json_type(j, '$.cast_wheel_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN 'number' WHEN json_type(j, '$.cast_wheel_speed') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.cast_wheel_speed'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN 'numeric_text' ELSE 'invalid' END = 'invalid') AS invalid FROM docs WHERE j IS NOT NULL
