-- The sales lines of the batches that pass the order checks.
-- uses: picked_orders, goods_lines, merge_rejections
SELECT batch_id, l.*
FROM picked_orders
JOIN goods_lines l USING (order_id)
WHERE batch_id NOT IN (SELECT batch_id FROM merge_rejections)
