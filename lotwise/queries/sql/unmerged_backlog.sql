-- uses: goods_lines
SELECT product_id, date_trunc('week', coalesce(commitment_date, date_order))::DATE AS due_week, sum(qty) AS qty,
       count(DISTINCT order_id) AS orders, min(date_order) AS oldest_order
FROM goods_lines
JOIN sale_order USING (order_id)
WHERE state = 'sale' AND merged IS NOT TRUE
GROUP BY product_id, due_week
