-- Sale line rows delivered two or more times with every column equal (NULL equal to NULL).
SELECT sale_id, line_no, product_sku, quantity, CAST(amount AS DOUBLE) AS amount, _ingestion_ts, _batch_id,
       batch_label, count(*) AS copies
FROM sale_line_batches GROUP BY ALL HAVING count(*) >= 2
