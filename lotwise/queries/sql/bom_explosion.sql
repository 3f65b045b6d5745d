-- uses: bom_paths
SELECT product_id, component_id, sum(weight) AS qty_per_unit, min(depth) AS min_depth, max(depth) AS max_depth, is_leaf
FROM bom_paths
GROUP BY product_id, component_id, is_leaf
