WITH t AS (SELECT load_id, count(*) AS docs, CAST(sum(strlen(json_document)) AS BIGINT) AS bytes, min(created_on) AS started, max(created_on) AS ended, (epoch_us(max(created_on)) - epoch_us(min(created_on))) / 1e6 AS elapsed_seconds FROM metric_docs GROUP BY load_id)
SELECT load_id, docs, bytes, (started AT TIME ZONE 'UTC') AS started, (ended AT TIME ZONE 'UTC') AS ended, elapsed_seconds, CASE WHEN elapsed_seconds > 0 THEN docs / elapsed_seconds END AS docsPerSecond, CASE WHEN elapsed_seconds > 0 THEN bytes / 1048576.0 / elapsed_seconds END AS megaBytesPerSecond FROM t
