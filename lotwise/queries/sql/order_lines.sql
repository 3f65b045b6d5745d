SELECT DISTINCT line_id, order_id, product_id, qty
FROM sale_order_line
WHERE order_id IN (SELECT order_id FROM merge_selection)
