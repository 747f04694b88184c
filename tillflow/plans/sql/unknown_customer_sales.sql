SELECT customer_id, count(*) AS n_sales, CAST(sum(total_amount) AS DOUBLE) AS total_amount
FROM headers
WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
