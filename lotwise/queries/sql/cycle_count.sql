-- uses: stored_steps, converted_orders
SELECT workorder_id, ceil(round(units / capacity, 9)) AS cycles
FROM stored_steps
LEFT JOIN converted_orders USING (production_id)
