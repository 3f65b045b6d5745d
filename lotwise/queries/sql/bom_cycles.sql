-- uses: bom_links
WITH RECURSIVE reach AS (
    SELECT product_id, component_id FROM bom_links
    UNION
    SELECT r.product_id, l.component_id FROM reach r JOIN bom_links l ON l.product_id = r.component_id
), members AS (
    SELECT a.product_id, min(a.component_id) AS cycle_id
    FROM reach a
    JOIN reach b ON b.product_id = a.component_id AND b.component_id = a.product_id
    GROUP BY a.product_id
), users AS (
    SELECT product_id, 0 AS distance FROM members
    UNION
    SELECT l.product_id, distance + 1
    FROM users u
    JOIN bom_links l ON l.component_id = u.product_id
    WHERE l.product_id NOT IN (SELECT product_id FROM members)
)
SELECT product_id, cycle_id IS NOT NULL AS on_cycle, cycle_id, min(distance) AS distance
FROM users
LEFT JOIN members USING (product_id)
GROUP BY product_id, cycle_id
