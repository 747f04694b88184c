-- not_null counts NULL rows; unique counts distinct non-NULL values on two or more rows.
SELECT check_name, model, column_name, failures, failures > 0 AS should_warn, failures > 0 AS should_error
FROM (
    SELECT 'not_null_dim_product_product_id' AS check_name, 'dim_product' AS model, 'product_id' AS column_name,
           (SELECT count(*) FROM products WHERE product_sku IS NULL) AS failures
    UNION ALL
    SELECT 'unique_dim_product_product_id', 'dim_product', 'product_id',
           (SELECT count(*) FROM (SELECT product_sku FROM products WHERE product_sku IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'not_null_dim_customer_customer_id', 'dim_customer', 'customer_id',
           (SELECT count(*) FROM customers WHERE customer_id IS NULL)
    UNION ALL
    SELECT 'unique_dim_customer_customer_id', 'dim_customer', 'customer_id',
           (SELECT count(*) FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL
    SELECT 'not_null_sales_item_sales_item_id', 'sales_item', 'sales_item_id',
           (SELECT count(*) FROM fact WHERE sales_item_id IS NULL)
    UNION ALL
    SELECT 'unique_sales_item_sales_item_id', 'sales_item', 'sales_item_id',
           (SELECT count(*) FROM (SELECT sales_item_id FROM fact WHERE sales_item_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
)
ORDER BY check_name
