-- Each sales line for a product that can be made, once.
SELECT DISTINCT l.*, p.uom_units AS product_units
FROM sale_order_line l
JOIN product p USING (product_id)
WHERE p.type IN ('product', 'consu')
