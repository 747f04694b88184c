SELECT product_sku, count(*) AS n_lines, count(DISTINCT sale_id) AS n_sales, CAST(sum(amount) AS DOUBLE) AS total_amount
FROM lines WHERE product_sku IS NULL OR product_sku NOT IN (SELECT product_sku FROM products WHERE product_sku IS NOT NULL)
GROUP BY product_sku
