-- uses: sewing_workcenters, stored_steps
SELECT c.*,
       (SELECT count(DISTINCT template_id) FROM product WHERE list_contains(sewing_team_ids, c.workcenter_id))
           AS templates,
       count(workorder_id) AS open_steps, coalesce(sum(duration_expected), 0) AS open_minutes
FROM sewing_workcenters c
LEFT JOIN stored_steps s
    ON s.workcenter_id = c.workcenter_id AND is_sewing AND state IN ('pending', 'waiting', 'ready', 'progress')
GROUP BY c.workcenter_id, c.company_id, c.name
