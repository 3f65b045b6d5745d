-- uses: lot_workorders, highest_keys
WITH named AS (
    SELECT production_id, min(plan_id) AS given_plan_id
    FROM split_productions
    LEFT JOIN workorder USING (production_id)
    GROUP BY production_id
), plans AS (
    SELECT *, coalesce(given_plan_id, (SELECT plan_id FROM highest_keys)
                  + row_number() OVER (PARTITION BY given_plan_id ORDER BY production_id)) AS plan_id
    FROM named
), steps AS (
    SELECT plan_id FROM lot_workorders JOIN plans USING (production_id)
    UNION ALL
    SELECT plan_id FROM workorder ANTI JOIN named USING (production_id)
)
SELECT production_id, lot_no, qty, given_plan_id, plan_id,
       (SELECT count(*) FROM steps WHERE steps.plan_id = plans.plan_id) AS plan_steps
FROM split_productions
JOIN plans USING (production_id)
