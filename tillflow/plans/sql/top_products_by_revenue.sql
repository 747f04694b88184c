SELECT month, CAST(rnk AS INTEGER) AS rank, product_sku, CAST(revenue AS DOUBLE) AS revenue, CAST(units AS DOUBLE) AS units
FROM (
    SELECT month, product_sku, revenue, units,
           row_number() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, product_sku) AS rnk
    FROM (SELECT CAST(date_trunc('month', sales_datetime) AS DATE) AS month, product_sku,
                 sum(item_amount) AS revenue, sum(item_quantity) AS units
          FROM fact WHERE sales_datetime IS NOT NULL AND product_sku IS NOT NULL GROUP BY 1, 2)
)
WHERE rnk <= 10
