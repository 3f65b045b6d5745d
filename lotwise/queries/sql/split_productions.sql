-- uses: split_lots, split_eligible
SELECT production_id, lot_no, l.qty, product_id, company_id, bom_id, planned_start, reference,
       lot_no = 0 AS split_done, CASE WHEN lot_no > 0 THEN name END AS parent_name
FROM split_lots l
JOIN production USING (production_id)
WHERE production_id IN (SELECT production_id FROM split_eligible)
