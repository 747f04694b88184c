SELECT id, datetime, CAST(total_amount AS DOUBLE) AS total_amount, customer_id, _batch_id
FROM headers WHERE id NOT IN (SELECT sale_id FROM lines WHERE sale_id IS NOT NULL)
