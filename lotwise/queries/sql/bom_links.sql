-- What one unit of each product takes of its direct components.
-- uses: preferred_boms
SELECT product_id, entry.component_id, sum(entry.qty / qty) AS weight
FROM (SELECT product_id, qty, unnest(components) AS entry FROM preferred_boms WHERE qty > 0)
WHERE entry.component_id IS NOT NULL AND entry.qty > 0
GROUP BY product_id, entry.component_id
