-- Everything whose lot size is asked for: stored orders at their plant's budget (`hours` is null) and at
-- trial budgets, and the demand lines that are to be split.
-- uses: converted_orders, stored_steps, bom_steps, total_duration, resolve_bom, apply_demand_edits
WITH stored_routes AS (
    SELECT production_id, min(stated_capacity) AS min_capacity,
           list(struct_pack(setup, capacity, cycle_time, efficiency)) AS steps
    FROM stored_steps WHERE setup IS NOT NULL GROUP BY production_id
), bom_routes AS (
    SELECT bom_id, min(stated_capacity) AS min_capacity,
           list(struct_pack(setup, capacity, cycle_time, efficiency)) AS steps
    FROM bom_steps WHERE setup IS NOT NULL GROUP BY bom_id
), cases AS (
    SELECT production_id, unnest([NULL, 2, 4, 8, 12, 24]) AS hours, company_id, bom_id, qty, uom_units,
           product_units, steps, min_capacity, stored_minutes, state = 'draft' AND split_done IS NOT TRUE AS is_draft
    FROM converted_orders
    JOIN total_duration USING (production_id)
    LEFT JOIN stored_routes USING (production_id)
    UNION ALL BY NAME
    SELECT batch_id, line_no, company_id, bom_id, qty, 1 AS uom_units, 1 AS product_units, steps, min_capacity
    FROM apply_demand_edits
    JOIN product USING (product_id)
    JOIN resolve_bom USING (product_id)
    LEFT JOIN bom_routes USING (bom_id)
    WHERE split
)
SELECT cases.*, bom_qty, unit_minutes, split_enabled, coalesce(hours, split_hours, 0) * 60 AS budget,
       list_bool_or([s.capacity + s.cycle_time + s.efficiency IS NULL FOR s IN steps]) AS is_void,
       list_bool_or([s.cycle_time > 0 FOR s IN steps]) AS grows
FROM cases
LEFT JOIN unit_duration USING (bom_id)
LEFT JOIN company USING (company_id)
WHERE hours IS NULL OR is_draft
