-- uses: picked_orders
SELECT batch_id, order_id, name FROM picked_orders WHERE merged
