SELECT sale_id, line_no, product_sku, quantity, CAST(amount AS DOUBLE) AS amount, _batch_id
FROM lines WHERE sale_id NOT IN (SELECT id FROM headers) OR sale_id IS NULL
