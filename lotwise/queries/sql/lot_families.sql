WITH RECURSIVE members AS (
    SELECT production_id, production_id AS root_id, 0 AS generation, qty * uom_units AS base_qty
    FROM production
    WHERE parent_id IS NULL OR parent_id NOT IN (SELECT production_id FROM production)
    UNION ALL
    SELECT p.production_id, root_id, generation + 1, qty * uom_units
    FROM members m
    JOIN production p ON p.parent_id = m.production_id
), families AS (
    SELECT root_id, count(*) AS family_size, sum(base_qty) AS family_qty FROM members GROUP BY root_id
)
SELECT production_id, root_id, generation, family_size, family_qty
FROM production
LEFT JOIN members USING (production_id)
LEFT JOIN families USING (root_id)
