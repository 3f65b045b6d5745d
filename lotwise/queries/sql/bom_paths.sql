-- Every single path down from a product that can be broken down, with the nominal minutes of its components.
-- uses: bom_cycles, resolve_bom
WITH RECURSIVE links AS (
    SELECT l.*, coalesce(unit_minutes, 0) AS minutes
    FROM bom_links l
    LEFT JOIN resolve_bom r ON r.product_id = l.component_id
    WHERE l.product_id NOT IN (SELECT product_id FROM bom_cycles)
), paths AS (
    SELECT *, 1 AS depth FROM links
    UNION ALL
    SELECT p.product_id, l.component_id, p.weight * l.weight, p.minutes + l.minutes, depth + 1
    FROM paths p
    JOIN links l ON l.product_id = p.component_id
)
SELECT *, component_id NOT IN (SELECT product_id FROM links) AS is_leaf FROM paths
