SELECT product_sku, description, CAST(unit_amount AS DOUBLE) AS unit_amount, supplier, _ingestion_ts, _batch_id
FROM products
