-- uses: dated_steps
SELECT workorder_id, plan_id, (row_number() OVER (PARTITION BY plan_id ORDER BY date_from, workorder_id))::INT AS position,
       production_id, workcenter_id, date_from, date_to
FROM dated_steps
WHERE plan_id IS NOT NULL AND date_from IS NOT NULL
