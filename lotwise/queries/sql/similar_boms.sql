-- uses: preferred_boms
WITH items AS (
    SELECT product_id, len(ids) AS size, unnest(ids) AS item
    FROM (SELECT product_id, list_distinct([entry.component_id FOR entry IN components]) AS ids FROM preferred_boms)
    WHERE len(ids) >= 3
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::INT AS shared,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a
JOIN items b ON a.item = b.item AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.size, b.size
HAVING similarity >= 0.6
