-- Per landed batch of the four batch tables: NULL keys, repeated keys, bad values, acceptance.
SELECT table_name, _batch_id, batch_label, n_rows, null_keys, repeated_keys, bad_values,
       null_keys = 0 AND repeated_keys = 0 AND bad_values = 0 AS accepted
FROM (
    SELECT 'product_batches' AS table_name, _batch_id, any_value(batch_label) AS batch_label,
           sum(n) AS n_rows, coalesce(sum(n) FILTER (WHERE product_sku IS NULL), 0) AS null_keys,
           count(*) FILTER (WHERE product_sku IS NOT NULL AND n >= 2) AS repeated_keys, 0 AS bad_values
    FROM (SELECT _batch_id, batch_label, product_sku, count(*) AS n FROM product_batches GROUP BY ALL)
    GROUP BY _batch_id
    UNION ALL
    SELECT 'customer_batches', _batch_id, any_value(batch_label), sum(n),
           coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0),
           count(*) FILTER (WHERE customer_id IS NOT NULL AND n >= 2), 0
    FROM (SELECT _batch_id, batch_label, customer_id, count(*) AS n FROM customer_batches GROUP BY ALL)
    GROUP BY _batch_id
    UNION ALL
    SELECT 'sale_header_batches', _batch_id, any_value(batch_label), sum(n),
           coalesce(sum(n) FILTER (WHERE id IS NULL), 0),
           count(*) FILTER (WHERE id IS NOT NULL AND n >= 2), sum(bad)
    FROM (SELECT _batch_id, batch_label, id, count(*) AS n,
                 sum(CASE WHEN datetime IS NOT NULL AND _ts IS NULL THEN 1 ELSE 0 END) AS bad
          FROM header_parsed GROUP BY ALL)
    GROUP BY _batch_id
    UNION ALL
    SELECT 'sale_line_batches', _batch_id, any_value(batch_label), sum(n),
           coalesce(sum(n) FILTER (WHERE sale_id IS NULL OR line_no IS NULL), 0),
           count(*) FILTER (WHERE sale_id IS NOT NULL AND line_no IS NOT NULL AND n >= 2), 0
    FROM (SELECT _batch_id, batch_label, sale_id, line_no, count(*) AS n FROM sale_line_batches GROUP BY ALL)
    GROUP BY _batch_id
)
