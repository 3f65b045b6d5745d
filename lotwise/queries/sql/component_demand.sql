-- uses: converted_orders
SELECT production_id, entry.component_id, sum(coalesce(entry.qty, 0)) * units / b.qty AS qty
FROM converted_orders
JOIN (SELECT bom_id, qty, unnest(components) AS entry FROM bom) b USING (bom_id)
WHERE b.qty > 0 AND entry.component_id IS NOT NULL
GROUP BY production_id, entry.component_id, units, b.qty
