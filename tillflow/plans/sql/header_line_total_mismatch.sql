SELECT h.id, CAST(h.total_amount AS DOUBLE) AS total_amount, CAST(coalesce(s.amount, 0) AS DOUBLE) AS lines_amount,
       CAST(h.total_amount - coalesce(s.amount, 0) AS DOUBLE) AS difference
FROM headers h LEFT JOIN (SELECT sale_id, sum(amount) AS amount FROM lines GROUP BY 1) s ON s.sale_id = h.id
WHERE h.total_amount IS NULL OR h.total_amount <> coalesce(s.amount, 0)
