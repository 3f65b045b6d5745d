-- uses: goods_lines
WITH movements AS (
    SELECT product_id, commitment_date AS due, qty * coalesce(uom_units, product_units) AS sold, 0 AS made
    FROM goods_lines
    JOIN sale_order USING (order_id)
    WHERE state = 'sale' AND commitment_date >= TIMESTAMP '2024-07-01'
    UNION ALL
    SELECT product_id, greatest(planned_start, TIMESTAMP '2024-07-01'), 0,
           greatest(qty - coalesce(qty_produced, 0), 0) * o.uom_units
    FROM production o
    JOIN product USING (product_id)
    WHERE state IN ('draft', 'confirmed', 'progress') AND type IN ('product', 'consu')
)
SELECT product_id, date_trunc('week', due)::DATE AS week, sum(sold) AS demand, sum(made) AS supply,
       sum(sum(made) - sum(sold)) OVER (PARTITION BY product_id ORDER BY week) AS balance
FROM movements
GROUP BY product_id, week
