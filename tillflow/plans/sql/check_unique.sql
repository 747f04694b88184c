SELECT id AS unique_field, count(*) AS n_records FROM sale_header_batches WHERE id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
