SELECT DISTINCT line_id, product_id, qty, coalesce(qty * l.uom_units / p.uom_units, qty) AS product_qty
FROM sale_order_line l
LEFT JOIN product p USING (product_id)
WHERE product_id IS NOT NULL
