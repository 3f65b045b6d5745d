-- Each operation with its place in the route, its cycle time, null if negative, and the values of its work center.
-- uses: machines
SELECT bom_id, operation_id, workcenter_id, (row_number() OVER route)::INT AS step_no,
       lead(operation_id) OVER route IS NOT NULL AS has_next,
       CASE WHEN coalesce(time_cycle, 0) >= 0 THEN coalesce(time_cycle, 0) END AS cycle_time,
       stated_capacity, setup, capacity, efficiency
FROM bom_operation
LEFT JOIN machines USING (workcenter_id)
WINDOW route AS (PARTITION BY bom_id ORDER BY seq NULLS LAST, operation_id)
