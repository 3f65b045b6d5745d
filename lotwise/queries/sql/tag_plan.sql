-- uses: split_productions, highest_keys
WITH plans AS (
    SELECT production_id, (SELECT plan_id FROM highest_keys) + row_number() OVER (ORDER BY production_id) AS new_id
    FROM split_productions
    WHERE lot_no = 0
)
SELECT workorder_id, production_id, coalesce(new_id, plan_id) AS plan_id
FROM workorder
LEFT JOIN plans USING (production_id)
