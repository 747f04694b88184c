-- Silver tables from the landed batches, for DuckDB: per-batch key checks, accepted batches,
-- last accepted delivery per key in load order (batch_label, then _batch_id).
product_checks AS (
    SELECT _batch_id,
           coalesce(sum(n) FILTER (WHERE product_sku IS NULL), 0) AS null_keys,
           count(*) FILTER (WHERE product_sku IS NOT NULL AND n >= 2) AS repeated_keys
    FROM (SELECT _batch_id, product_sku, count(*) AS n FROM product_batches GROUP BY ALL)
    GROUP BY _batch_id
),
products AS (
    SELECT product_sku, description, unit_amount, supplier, _ingestion_ts, _batch_id
    FROM product_batches
    WHERE _batch_id IN (SELECT _batch_id FROM product_checks WHERE null_keys = 0 AND repeated_keys = 0)
    QUALIFY row_number() OVER (PARTITION BY product_sku ORDER BY batch_label DESC, _batch_id DESC) = 1
),
customer_checks AS (
    SELECT _batch_id,
           coalesce(sum(n) FILTER (WHERE customer_id IS NULL), 0) AS null_keys,
           count(*) FILTER (WHERE customer_id IS NOT NULL AND n >= 2) AS repeated_keys
    FROM (SELECT _batch_id, customer_id, count(*) AS n FROM customer_batches GROUP BY ALL)
    GROUP BY _batch_id
),
customers AS (
    SELECT customer_id, emails, phone_numbers, _ingestion_ts, _batch_id
    FROM customer_batches
    WHERE _batch_id IN (SELECT _batch_id FROM customer_checks WHERE null_keys = 0 AND repeated_keys = 0)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_label DESC, _batch_id DESC) = 1
),
header_parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:?\d{2})?')
                THEN try_cast(CASE WHEN regexp_matches(datetime, '(Z|[+-]\d{2}:?\d{2})$') THEN datetime
                                   ELSE datetime || 'Z' END AS TIMESTAMPTZ)
           END AS _ts
    FROM sale_header_batches
),
header_checks AS (
    SELECT _batch_id,
           coalesce(sum(n) FILTER (WHERE id IS NULL), 0) AS null_keys,
           count(*) FILTER (WHERE id IS NOT NULL AND n >= 2) AS repeated_keys,
           sum(bad) AS bad_values
    FROM (SELECT _batch_id, id, count(*) AS n,
                 sum(CASE WHEN datetime IS NOT NULL AND _ts IS NULL THEN 1 ELSE 0 END) AS bad
          FROM header_parsed GROUP BY ALL)
    GROUP BY _batch_id
),
headers AS (
    SELECT id, _ts AS datetime, total_amount, customer_id, _ingestion_ts, _batch_id
    FROM header_parsed
    WHERE _batch_id IN (SELECT _batch_id FROM header_checks
                        WHERE null_keys = 0 AND repeated_keys = 0 AND bad_values = 0)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_label DESC, _batch_id DESC) = 1
),
line_checks AS (
    SELECT _batch_id,
           coalesce(sum(n) FILTER (WHERE sale_id IS NULL OR line_no IS NULL), 0) AS null_keys,
           count(*) FILTER (WHERE sale_id IS NOT NULL AND line_no IS NOT NULL AND n >= 2) AS repeated_keys
    FROM (SELECT _batch_id, sale_id, line_no, count(*) AS n FROM sale_line_batches GROUP BY ALL)
    GROUP BY _batch_id
),
lines AS (
    SELECT sale_id, line_no, product_sku, quantity, amount, _ingestion_ts, _batch_id
    FROM sale_line_batches
    WHERE _batch_id IN (SELECT _batch_id FROM line_checks WHERE null_keys = 0 AND repeated_keys = 0)
    QUALIFY row_number() OVER (PARTITION BY sale_id, line_no ORDER BY batch_label DESC, _batch_id DESC) = 1
),
-- The line fact. The discount is computed on unscaled integers and rounded half away from zero:
-- R(n, d) = sign(n) * sign(d) * ((2|n| + |d|) // (2|d|)), here in units of 0.0001.
fact_base AS (
    SELECT l.sale_id, l.line_no, h.datetime AS _ts, h.customer_id, l.amount, l.product_sku, l.quantity,
           p.description, p.unit_amount, p.supplier,
           CAST(round(l.amount * 10000) AS HUGEINT) AS a,
           CAST(round(p.unit_amount * 10000) AS HUGEINT) * l.quantity AS g
    FROM lines l JOIN headers h ON l.sale_id = h.id LEFT JOIN products p ON l.product_sku = p.product_sku
),
fact AS (
    SELECT CAST(sale_id AS VARCHAR) || '-' || CAST(line_no AS VARCHAR) AS sales_item_id,
           timezone('UTC', _ts) AS sales_datetime,
           amount AS item_amount, product_sku, CAST(quantity AS DECIMAL(18,4)) AS item_quantity,
           description AS product_description, customer_id, supplier,
           CASE WHEN amount IS NOT NULL AND unit_amount IS NOT NULL AND quantity > 0 AND unit_amount <> 0 THEN
                sign((g - a) * 10000) * sign(g) * ((2 * abs((g - a) * 10000) + abs(g)) // (2 * abs(g)))
           END AS discount_units
    FROM fact_base
)
