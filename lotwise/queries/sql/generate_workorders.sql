-- uses: converted_orders, bom_steps
SELECT production_id, operation_id, step_no, workcenter_id, has_next,
       setup + ceil(round(units / capacity, 9)) * cycle_time * 100 / efficiency AS minutes
FROM converted_orders
JOIN bom_steps USING (bom_id)
WHERE bom_id IN (SELECT bom_id FROM bom)
