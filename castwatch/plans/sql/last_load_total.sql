SELECT CAST(coalesce((SELECT total FROM load_stats WHERE time IS NOT NULL ORDER BY time DESC, total DESC LIMIT 1), 0) AS BIGINT) AS total
