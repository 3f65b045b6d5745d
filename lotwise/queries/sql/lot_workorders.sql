-- uses: split_productions
SELECT production_id, lot_no, operation_id, step_no, workcenter_id, has_next,
       setup + ceil(round(l.qty * uom_units / product_units / capacity, 9)) * cycle_time * 100 / efficiency AS minutes,
       'P' || production_id AS plan_key
FROM split_productions l
JOIN converted_orders USING (production_id, bom_id)
JOIN bom_steps USING (bom_id)
