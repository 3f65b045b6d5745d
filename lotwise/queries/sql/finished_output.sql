-- uses: remaining_qty, earliest_start
SELECT production_id, product_id, product_uom AS uom, units AS expected_qty, r.remaining_qty, e.earliest_start
FROM converted_orders o
JOIN remaining_qty r USING (production_id)
JOIN earliest_start e USING (production_id)
WHERE o.state IN ('draft', 'confirmed', 'progress', 'to_close')
