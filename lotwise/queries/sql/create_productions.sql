-- uses: merge_orders, highest_keys
WITH keyed AS (
    SELECT *, (SELECT production_id FROM highest_keys) + row_number() OVER (ORDER BY batch_id, line_no, lot_no) AS id
    FROM merge_orders
)
SELECT id AS production_id, 'MO/' || id AS name, o.product_id, o.company_id, bom_id, d.qty,
       0::DOUBLE AS qty_produced, uom, uom_units, 'draft' AS state, false AS split_done, o.reference, o.planned_start,
       NULL::BIGINT AS parent_id
FROM keyed o
JOIN apply_demand_edits d USING (batch_id, line_no)
JOIN product p ON p.product_id = o.product_id
WHERE lot_no = 0
