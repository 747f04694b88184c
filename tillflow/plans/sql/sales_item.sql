-- The line-grain sales fact.
SELECT sales_item_id, sales_datetime, CAST(item_amount AS DOUBLE) AS item_amount, product_sku,
       CAST(item_quantity AS DOUBLE) AS item_quantity, product_description,
       discount_units / 10000.0 AS discount_perc
FROM fact
