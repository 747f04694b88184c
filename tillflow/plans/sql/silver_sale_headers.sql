SELECT id, datetime, CAST(total_amount AS DOUBLE) AS total_amount, customer_id, _ingestion_ts, _batch_id
FROM headers
