-- uses: order_needs, preferred_boms, bom_steps
WITH amounts AS (
    SELECT batch_id, product_id, order_id, sum(qty) AS amount
    FROM order_needs
    GROUP BY GROUPING SETS ((batch_id, product_id, order_id), (batch_id, product_id))
), timed AS (
    SELECT batch_id, order_id IS NULL AS is_merged,
           sum(setup + ceil(round(amount / capacity, 9)) * cycle_time * 100 / efficiency) AS minutes
    FROM amounts
    JOIN preferred_boms USING (product_id)
    JOIN bom_steps USING (bom_id)
    WHERE setup IS NOT NULL
    GROUP BY batch_id, product_id, order_id
    HAVING count(capacity + cycle_time + efficiency) = count(*)
)
SELECT batch_id, count(*) FILTER (NOT is_merged) AS separate_orders, count(*) FILTER (is_merged) AS merged_orders,
       sum(minutes) FILTER (NOT is_merged) AS separate_minutes, sum(minutes) FILTER (is_merged) AS merged_minutes
FROM timed
GROUP BY batch_id
