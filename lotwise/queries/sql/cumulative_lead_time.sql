-- uses: bom_paths
SELECT product_id, coalesce(unit_minutes, 0) AS own_minutes,
       own_minutes + (SELECT coalesce(max(minutes), 0) FROM bom_paths p WHERE p.product_id = r.product_id AND is_leaf)
           AS path_minutes,
       (SELECT coalesce(max(depth), 0) FROM bom_paths p WHERE p.product_id = r.product_id) AS levels_below,
       (SELECT coalesce(max(depth), 0) FROM bom_paths p WHERE p.component_id = r.product_id) AS low_level
FROM resolve_bom r
WHERE product_id NOT IN (SELECT product_id FROM bom_cycles)
