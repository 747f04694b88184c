-- Every landed product row with the product rules it breaks, in rule order.
SELECT product_sku, description, CAST(unit_amount AS DOUBLE) AS unit_amount, supplier, _ingestion_ts, _batch_id,
       batch_label, errors, len(errors) = 0 AS valid
FROM (
    SELECT *, list_filter([
        CASE WHEN product_sku IS NULL THEN 'product_sku_missing' END,
        CASE WHEN description IS NULL THEN 'description_missing' END,
        CASE WHEN unit_amount IS NULL THEN 'unit_amount_missing' END,
        CASE WHEN supplier IS NULL THEN 'supplier_missing' END,
        CASE WHEN unit_amount < 0 THEN 'unit_amount_negative' END
    ], lambda x: x IS NOT NULL) AS errors
    FROM product_batches
)
