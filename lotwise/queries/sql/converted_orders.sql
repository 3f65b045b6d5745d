-- Each manufacturing order with the sizes of its own unit and its product's, and its quantity in the latter.
SELECT o.*, coalesce(p.uom_units, o.uom_units) AS product_units, coalesce(p.uom, o.uom) AS product_uom,
       coalesce(o.qty * o.uom_units / p.uom_units, o.qty) AS units, p.sewing_team_ids
FROM production o
LEFT JOIN product p USING (product_id)
