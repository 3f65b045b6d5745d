-- Each work order with its cycle time, null if negative, and the values of its work center.
-- uses: machines
SELECT w.*, o.is_sewing, CASE WHEN coalesce(time_cycle, 0) >= 0 THEN coalesce(time_cycle, 0) END AS cycle_time,
       m.* EXCLUDE (workcenter_id, company_id)
FROM workorder w
LEFT JOIN bom_operation o USING (operation_id)
LEFT JOIN machines m ON m.workcenter_id = w.workcenter_id
