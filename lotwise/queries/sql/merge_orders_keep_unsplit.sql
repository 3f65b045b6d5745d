-- uses: merge_outcomes, case_lots
SELECT batch_id, line_no, coalesce(lot_no, 0) AS lot_no, product_id, coalesce(lot_qty, d.qty) AS qty,
       CASE WHEN c.verdict NOT IN ('SPLIT', 'NO_BOM') THEN c.verdict END AS split_error
FROM apply_demand_edits d
JOIN merge_outcomes USING (batch_id)
LEFT JOIN sized_cases c USING (batch_id, line_no)
LEFT JOIN case_lots USING (batch_id, line_no)
WHERE outcome IN ('ACCEPTED', 'SPLIT_FAILED')
