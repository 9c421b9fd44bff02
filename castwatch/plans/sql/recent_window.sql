SELECT id, (created_on AT TIME ZONE 'UTC') AS created_on, load_id FROM metric_docs WHERE created_on >= (now() - INTERVAL 10 SECOND)
