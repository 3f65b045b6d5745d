-- uses: consolidate_demand
WITH versions AS (
    SELECT batch_id, line_no, 0 AS version, product_id, qty FROM consolidate_demand
    UNION ALL BY NAME
    SELECT batch_id, generate_subscripts(edits, 1) AS version, unnest(edits, recursive := true)
    FROM merge_batch
    WHERE batch_id NOT IN (SELECT batch_id FROM merge_rejections)
), edited AS (
    SELECT batch_id, line_no, arg_max(product_id, version) AS product_id, coalesce(arg_max(qty, version), 0) AS qty,
           coalesce(arg_max(v.planned_start, version), b.planned_start) AS planned_start,
           coalesce(arg_max(split, version), false) AS split, arg_max(reference, version) AS reference
    FROM versions v
    JOIN merge_batch b USING (batch_id)
    WHERE line_no IS NOT NULL
    GROUP BY batch_id, line_no, b.planned_start
    HAVING arg_max(removed, version) IS NOT TRUE
)
SELECT *,
       CASE WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM product) THEN 'MISSING_PRODUCT'
            WHEN planned_start IS NULL THEN 'MISSING_DATE'
            WHEN reference NOT IN ('a', 'b', 'c') THEN 'BAD_REFERENCE' END AS problem
FROM edited
