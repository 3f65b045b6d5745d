-- uses: goods_lines
SELECT product_id, sum(qty) AS qty, count(*) AS lines, max(created_at) AS last_created
FROM goods_lines
JOIN sale_order USING (order_id)
WHERE state = 'sale' AND merged IS NOT TRUE
GROUP BY product_id
