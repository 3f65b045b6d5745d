-- uses: stored_steps
SELECT production_id, min(stated_capacity) AS min_capacity FROM stored_steps GROUP BY production_id
