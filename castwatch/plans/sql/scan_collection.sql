SELECT id, (created_on AT TIME ZONE 'UTC') AS created_on, json_document FROM device_docs
