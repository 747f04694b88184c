-- Units, revenue and exact mean discount per UTC calendar day (midnight as wall clock).
SELECT CAST(CAST(sales_datetime AS DATE) AS TIMESTAMP) AS day,
       CAST(sum(item_quantity) AS DOUBLE) AS total_units,
       CAST(sum(item_amount) AS DOUBLE) AS total_revenue,
       CASE WHEN count(discount_units) > 0 THEN
            (sign(sum(discount_units)) * ((2 * abs(sum(discount_units) * 10000) + count(discount_units))
                                          // (2 * count(discount_units)))) / 100000000.0
       END AS avg_discount
FROM fact GROUP BY 1 ORDER BY 1 NULLS LAST
