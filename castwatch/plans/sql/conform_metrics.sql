WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM metric_docs),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
sp AS (SELECT *, coalesce(CASE WHEN json_type(j, '$.sampleperiod') = 'VARCHAR' THEN json_extract_string(j, '$.sampleperiod') END, CASE WHEN json_type(j, '$.sampleperiod."$date"') = 'VARCHAR' THEN json_extract_string(j, '$.sampleperiod."$date"') END) AS sp_text FROM docs)
SELECT id, (created_on AT TIME ZONE 'UTC') AS created_on, load_id, coalesce(CASE WHEN json_type(j, '$._id."$oid"') = 'VARCHAR' THEN json_extract_string(j, '$._id."$oid"') END, CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN json_extract_string(j, '$._id') END) AS object_id, CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine,
       CASE WHEN regexp_full_match(sp_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})') THEN (TRY_CAST(sp_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC') END AS sampleperiod,
       CASE WHEN json_type(j, '$.cast_bar_temperature') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.cast_bar_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.cast_bar_temperature') AS DOUBLE) END WHEN json_type(j, '$.cast_bar_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.cast_bar_temperature') AS DOUBLE) WHEN json_type(j, '$.cast_bar_temperature') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.cast_bar_temperature') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS cast_bar_temperature,
       CASE WHEN json_type(j, '$.solube_oil_temperature') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.solube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.solube_oil_temperature') AS DOUBLE) END WHEN json_type(j, '$.solube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.solube_oil_temperature') AS DOUBLE) WHEN json_type(j, '$.solube_oil_temperature') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.solube_oil_temperature') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS solube_oil_temperature,
       CASE WHEN json_type(j, '$.casting_water_temprature') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.casting_water_temprature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.casting_water_temprature') AS DOUBLE) END WHEN json_type(j, '$.casting_water_temprature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.casting_water_temprature') AS DOUBLE) WHEN json_type(j, '$.casting_water_temprature') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.casting_water_temprature') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS casting_water_temprature,
       CASE WHEN json_type(j, '$.flue_gaz_temperature') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.flue_gaz_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.flue_gaz_temperature') AS DOUBLE) END WHEN json_type(j, '$.flue_gaz_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.flue_gaz_temperature') AS DOUBLE) WHEN json_type(j, '$.flue_gaz_temperature') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.flue_gaz_temperature') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS flue_gaz_temperature,
       CASE WHEN json_type(j, '$.iron_fe') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.iron_fe'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.iron_fe') AS DOUBLE) END WHEN json_type(j, '$.iron_fe') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.iron_fe') AS DOUBLE) WHEN json_type(j, '$.iron_fe') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.iron_fe') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS iron_fe,
       CASE WHEN json_type(j, '$.mill_rpm') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.mill_rpm'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.mill_rpm') AS DOUBLE) END WHEN json_type(j, '$.mill_rpm') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.mill_rpm') AS DOUBLE) WHEN json_type(j, '$.mill_rpm') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.mill_rpm') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS mill_rpm,
       CASE WHEN json_type(j, '$.cathode_voltage') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.cathode_voltage'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.cathode_voltage') AS DOUBLE) END WHEN json_type(j, '$.cathode_voltage') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.cathode_voltage') AS DOUBLE) WHEN json_type(j, '$.cathode_voltage') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.cathode_voltage') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS cathode_voltage,
       CASE WHEN json_type(j, '$.casting_rate') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.casting_rate'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.casting_rate') AS DOUBLE) END WHEN json_type(j, '$.casting_rate') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.casting_rate') AS DOUBLE) WHEN json_type(j, '$.casting_rate') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.casting_rate') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS casting_rate,
       CASE WHEN json_type(j, '$.silicon_si') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.silicon_si'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.silicon_si') AS DOUBLE) END WHEN json_type(j, '$.silicon_si') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.silicon_si') AS DOUBLE) WHEN json_type(j, '$.silicon_si') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.silicon_si') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS silicon_si,
       CASE WHEN json_type(j, '$.ambient_temperature') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.ambient_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.ambient_temperature') AS DOUBLE) END WHEN json_type(j, '$.ambient_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.ambient_temperature') AS DOUBLE) WHEN json_type(j, '$.ambient_temperature') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.ambient_temperature') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS ambient_temperature,
       CASE WHEN json_type(j, '$.lube_oil_temperature') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.lube_oil_temperature'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.lube_oil_temperature') AS DOUBLE) END WHEN json_type(j, '$.lube_oil_temperature') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.lube_oil_temperature') AS DOUBLE) WHEN json_type(j, '$.lube_oil_temperature') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.lube_oil_temperature') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS lube_oil_temperature,
       CASE WHEN json_type(j, '$.cast_wheel_speed') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(j, '$.cast_wheel_speed'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(j, '$.cast_wheel_speed') AS DOUBLE) END WHEN json_type(j, '$.cast_wheel_speed') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(j, '$.cast_wheel_speed') AS DOUBLE) WHEN json_type(j, '$.cast_wheel_speed') = 'BOOLEAN' THEN CASE WHEN CAST(json_extract(j, '$.cast_wheel_speed') AS BOOLEAN) THEN 1.0 ELSE 0.0 END END AS cast_wheel_speed
FROM sp
