-- uses: merge_outcomes, highest_keys
SELECT (SELECT plan_id FROM highest_keys) + row_number() OVER (ORDER BY batch_id) AS plan_id, batch_id
FROM merge_outcomes
WHERE outcome = 'ACCEPTED'
