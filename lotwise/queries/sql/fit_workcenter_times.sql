-- uses: cycle_count
SELECT workcenter_id, count(*) AS samples, regr_intercept(duration_actual, cycles * cycle_time) AS setup_minutes,
       regr_slope(duration_actual, cycles * cycle_time) AS pace, CASE WHEN pace > 0 THEN 100 / pace END AS efficiency
FROM stored_steps
JOIN cycle_count USING (workorder_id)
WHERE state = 'done' AND cycles IS NOT NULL AND cycle_time > 0 AND duration_actual > 0
GROUP BY workcenter_id
HAVING count(*) >= 10 AND count(DISTINCT cycles * cycle_time) >= 2
