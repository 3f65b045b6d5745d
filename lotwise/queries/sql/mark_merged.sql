-- uses: merge_outcomes
WITH taken AS (
    SELECT order_id, batch_id FROM picked_orders JOIN merge_outcomes USING (batch_id) WHERE outcome = 'ACCEPTED'
)
SELECT order_id, name, state, merged IS TRUE OR batch_id IS NOT NULL AS merged, batch_id
FROM sale_order
LEFT JOIN taken USING (order_id)
