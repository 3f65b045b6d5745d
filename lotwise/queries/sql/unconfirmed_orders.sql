-- uses: picked_orders
SELECT batch_id, order_id, name, state FROM picked_orders WHERE state IS DISTINCT FROM 'sale'
