-- uses: sized_cases
SELECT batch_id,
       CASE WHEN reason IS NOT NULL THEN reason
            WHEN 'MISSING_PRODUCT' IN problems THEN 'MISSING_PRODUCT'
            WHEN 'MISSING_DATE' IN problems THEN 'MISSING_DATE'
            WHEN 'BAD_REFERENCE' IN problems THEN 'BAD_REFERENCE'
            WHEN batch_id IN (SELECT batch_id FROM sized_cases WHERE verdict NOT IN ('SPLIT', 'NO_BOM'))
                THEN 'SPLIT_FAILED'
            ELSE 'ACCEPTED' END AS outcome,
       (SELECT count(*) FROM picked_orders p WHERE p.batch_id = b.batch_id) AS orders
FROM merge_batch b
LEFT JOIN merge_rejections USING (batch_id)
LEFT JOIN (SELECT batch_id, list(problem) AS problems FROM apply_demand_edits GROUP BY batch_id) USING (batch_id)
