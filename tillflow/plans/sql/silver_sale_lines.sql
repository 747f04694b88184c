SELECT sale_id, line_no, product_sku, quantity, CAST(amount AS DOUBLE) AS amount, _ingestion_ts, _batch_id
FROM lines
