SELECT production_id, count(*) AS steps, count(*) FILTER (state = 'done') AS done_steps,
       coalesce(sum(duration_expected) FILTER (state IS DISTINCT FROM 'done'), 0) AS open_minutes,
       first(workorder_id ORDER BY seq, workorder_id) FILTER (state IS DISTINCT FROM 'done') AS next_workorder_id,
       max(finished_at) FILTER (state = 'done') AS last_finished
FROM workorder
WHERE state IS DISTINCT FROM 'cancel'
GROUP BY production_id
