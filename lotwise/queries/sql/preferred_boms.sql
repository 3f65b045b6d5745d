-- The bill that each product uses.
SELECT *, count(*) OVER (PARTITION BY product_id) AS boms
FROM bom
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY seq NULLS LAST, bom_id) = 1
