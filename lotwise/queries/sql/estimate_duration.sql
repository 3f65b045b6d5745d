-- uses: step_minutes, total_duration, min_capacity
WITH routes AS (
    SELECT production_id, round(sum(minutes), 6) AS minutes, bool_or(minutes IS NULL) AS is_void
    FROM stored_steps
    JOIN step_minutes USING (workorder_id)
    WHERE setup IS NOT NULL
    GROUP BY production_id
)
SELECT production_id, CASE WHEN is_void THEN NULL ELSE coalesce(minutes, 0) END AS estimated_minutes,
       stored_minutes, min_capacity
FROM total_duration
LEFT JOIN routes USING (production_id)
LEFT JOIN min_capacity USING (production_id)
