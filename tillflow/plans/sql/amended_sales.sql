-- Sale ids delivered in two or more batches, with their distinct versions and label range.
SELECT id, count(DISTINCT _batch_id) AS n_batches,
       count(DISTINCT struct_pack(datetime := datetime, total_amount := total_amount, customer_id := customer_id)) AS n_versions,
       min(batch_label) AS first_label, max(batch_label) AS last_label
FROM sale_header_batches WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT _batch_id) >= 2
