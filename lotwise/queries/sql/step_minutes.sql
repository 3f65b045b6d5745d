-- uses: cycle_count
SELECT workorder_id, setup + cycles * cycle_time * 100 / efficiency AS minutes, duration_expected
FROM stored_steps
JOIN cycle_count USING (workorder_id)
