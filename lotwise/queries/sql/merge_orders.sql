-- uses: merge_orders_keep_unsplit
SELECT batch_id, line_no, lot_no, product_id, company_id, bom_id, l.qty, planned_start, reference,
       split AND bom_id IS NOT NULL AND lot_no = 0 AS split_done, operations AS workorders
FROM merge_orders_keep_unsplit l
JOIN apply_demand_edits USING (batch_id, line_no, product_id)
JOIN merge_outcomes USING (batch_id)
JOIN product USING (product_id)
JOIN resolve_bom USING (product_id)
WHERE outcome = 'ACCEPTED'
