WITH src AS (SELECT *, CASE WHEN json_valid(json_document) THEN json_document END AS j0 FROM device_docs),
docs AS (SELECT *, CASE WHEN json_type(j0) = 'OBJECT' AND len(json_keys(j0)) = len(list_distinct(json_keys(j0))) AND regexp_matches(json_document, '^\s*[{]') THEN j0 END AS j FROM src),
pts AS (SELECT id, created_on,
       CASE WHEN json_type(j, '$.id_machine') = 'VARCHAR' THEN json_extract_string(j, '$.id_machine') END AS id_machine,
       CASE WHEN json_type(j, '$.city') = 'VARCHAR' THEN json_extract_string(j, '$.city') END AS city,
       CASE WHEN json_type(j, '$.geometry.type') = 'VARCHAR' AND json_extract_string(j, '$.geometry.type') = 'Point' AND json_type(j, '$.geometry.coordinates') = 'ARRAY' AND json_array_length(j, '$.geometry.coordinates') = 2 THEN j END AS pj
       FROM docs),
num AS (SELECT *,
       CASE WHEN json_type(pj, '$.geometry.coordinates[0]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(pj, '$.geometry.coordinates[0]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(pj, '$.geometry.coordinates[0]') AS DOUBLE) END WHEN json_type(pj, '$.geometry.coordinates[0]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(pj, '$.geometry.coordinates[0]') AS DOUBLE) END AS lon0,
       CASE WHEN json_type(pj, '$.geometry.coordinates[1]') = 'VARCHAR' THEN CASE WHEN regexp_full_match(json_extract_string(pj, '$.geometry.coordinates[1]'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(json_extract_string(pj, '$.geometry.coordinates[1]') AS DOUBLE) END WHEN json_type(pj, '$.geometry.coordinates[1]') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'HUGEINT') THEN CAST(json_extract(pj, '$.geometry.coordinates[1]') AS DOUBLE) END AS lat0
       FROM pts),
r AS (SELECT id, created_on, id_machine, city,
       CASE WHEN lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lon0 END AS lon,
       CASE WHEN lon0 IS NOT NULL AND lat0 IS NOT NULL THEN lat0 END AS lat
       FROM num WHERE id_machine IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id_machine ORDER BY created_on, id) AS k,
                     row_number() OVER (PARTITION BY id_machine ORDER BY created_on DESC, id DESC) AS kd,
                     count(*) OVER (PARTITION BY id_machine) AS n FROM r)
SELECT f.id_machine, f.n AS registrations, (f.created_on AT TIME ZONE 'UTC') AS first_registered, (l.created_on AT TIME ZONE 'UTC') AS last_registered,
       f.lon AS first_lon, f.lat AS first_lat, l.lon AS last_lon, l.lat AS last_lat, f.city AS first_city, l.city AS last_city,
       NOT (f.lon IS NOT DISTINCT FROM l.lon AND f.lat IS NOT DISTINCT FROM l.lat AND f.city IS NOT DISTINCT FROM l.city) AS moved
FROM ranked f JOIN ranked l ON f.id_machine = l.id_machine AND f.k = 1 AND l.kd = 1
WHERE f.n > 1
