SELECT * FROM sale_order WHERE order_id IN (SELECT order_id FROM merge_selection)
