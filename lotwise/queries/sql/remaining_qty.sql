-- uses: converted_orders
SELECT production_id, state, greatest(qty - coalesce(qty_produced, 0), 0) * uom_units / product_units AS remaining_qty
FROM converted_orders
