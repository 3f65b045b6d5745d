-- The true counts that the product reach report estimates.
-- uses: goods_lines
SELECT product_id, coalesce(month, 'all') AS period, count(*) AS lines, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers
FROM goods_lines
JOIN (SELECT *, strftime(date_order, '%Y-%m') AS month FROM sale_order) USING (order_id)
WHERE state IN ('sale', 'done')
GROUP BY GROUPING SETS ((product_id, month), (product_id))
