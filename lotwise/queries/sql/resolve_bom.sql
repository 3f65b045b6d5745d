-- uses: preferred_boms, unit_duration
SELECT product_id, coalesce(boms, 0)::INT AS boms, bom_id, coalesce(operations, 0) AS operations, unit_minutes
FROM product
LEFT JOIN preferred_boms USING (product_id)
LEFT JOIN unit_duration USING (bom_id)
