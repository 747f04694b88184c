-- One row per period of unchanged list price per SKU over accepted product batches in load order.
deliveries AS (
    SELECT product_sku, unit_amount, _ingestion_ts, batch_label, _batch_id,
           lag(unit_amount) OVER w AS previous, row_number() OVER w AS n
    FROM product_batches
    WHERE _batch_id IN (SELECT _batch_id FROM product_checks WHERE null_keys = 0 AND repeated_keys = 0)
    WINDOW w AS (PARTITION BY product_sku ORDER BY batch_label, _batch_id)
),
starts AS (SELECT * FROM deliveries WHERE n = 1 OR previous IS DISTINCT FROM unit_amount)
SELECT product_sku, CAST(unit_amount AS DOUBLE) AS unit_amount, _ingestion_ts AS valid_from,
       lead(_ingestion_ts) OVER p AS valid_to, lead(_ingestion_ts) OVER p IS NULL AS is_current
FROM starts
WINDOW p AS (PARTITION BY product_sku ORDER BY batch_label, _batch_id)
