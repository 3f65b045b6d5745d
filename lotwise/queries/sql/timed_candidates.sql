-- Each work center that a work order may use, with its first place in the list and the computed minutes.
-- uses: stored_steps, converted_orders
WITH lists AS (
    SELECT workorder_id, s.workcenter_id AS own_id, o.company_id, units, cycle_time, duration_expected,
           CASE WHEN is_sewing AND len(sewing_team_ids) > 0 THEN sewing_team_ids
                ELSE list_concat([s.workcenter_id], alt_ids) END AS ids
    FROM stored_steps s
    JOIN converted_orders o USING (production_id)
    LEFT JOIN workcenter c ON c.workcenter_id = s.workcenter_id
)
SELECT workorder_id, workcenter_id, list_position(ids, workcenter_id) AS place, own_id, duration_expected,
       setup + ceil(round(units / capacity, 9)) * cycle_time * 100 / efficiency AS minutes
FROM (SELECT *, unnest(list_distinct(ids)) AS workcenter_id FROM lists)
JOIN machines USING (workcenter_id, company_id)
