WITH t AS (SELECT load_id, count(*) AS docs, CAST(sum(strlen(json_document)) AS BIGINT) AS bytes, min(created_on) AS started, max(created_on) AS ended, (epoch_us(max(created_on)) - epoch_us(min(created_on))) / 1e6 AS elapsed_seconds FROM metric_docs GROUP BY load_id)
SELECT load_id, (started AT TIME ZONE 'UTC') AS started, CAST(0 + sum(docs) OVER (ORDER BY started, load_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total FROM t
