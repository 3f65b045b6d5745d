-- uses: first_slot
WITH winners AS (
    SELECT *, count(*) OVER (PARTITION BY workorder_id) AS slots
    FROM first_slot
    JOIN candidate_workcenters USING (workorder_id, workcenter_id)
    QUALIFY row_number() OVER (PARTITION BY workorder_id ORDER BY date_to, candidate_no) = 1
)
SELECT workorder_id, if(slots > 0, 'PLANNED', 'NO_SLOT') AS status, coalesce(slots, 0)::INT AS options,
       w.workcenter_id, w.date_from, w.date_to
FROM waiting_steps
LEFT JOIN winners w USING (workorder_id)
