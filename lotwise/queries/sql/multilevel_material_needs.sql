-- uses: component_demand, bom_explosion
SELECT company_id, coalesce(e.component_id, d.component_id) AS component_id,
       sum(d.qty * coalesce(qty_per_unit, 1)) AS qty, count(DISTINCT production_id) AS productions,
       bool_or(d.component_id IN (SELECT product_id FROM bom_cycles)) AS unresolved
FROM component_demand d
JOIN production USING (production_id)
LEFT JOIN bom_explosion e ON e.product_id = d.component_id AND e.is_leaf
WHERE d.qty > 0 AND state IN ('draft', 'confirmed')
GROUP BY 1, 2
