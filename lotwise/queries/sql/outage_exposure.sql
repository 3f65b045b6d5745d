-- uses: candidate_workcenters
WITH taken AS (
    SELECT c.*, production_id, count(*) OVER (PARTITION BY workorder_id) = 1 AS is_sole
    FROM candidate_workcenters c
    JOIN workorder w USING (workorder_id)
    JOIN production p USING (production_id)
    WHERE minutes IS NOT NULL AND w.state IN ('pending', 'waiting', 'ready') AND p.state IN ('confirmed', 'progress')
)
SELECT workcenter_id, count(workorder_id) AS possible_steps, count(*) FILTER (is_sole) AS sole_steps,
       coalesce(sum(minutes) FILTER (is_sole), 0) AS sole_minutes,
       count(DISTINCT production_id) FILTER (is_sole) AS sole_productions
FROM workcenter
LEFT JOIN taken USING (workcenter_id)
GROUP BY workcenter_id
