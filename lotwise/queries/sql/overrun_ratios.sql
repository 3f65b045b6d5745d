-- The sorted ratios whose percentiles the overrun report estimates.
SELECT company_id, w.name AS step_name, list_sort(list(duration_actual / duration_expected)) AS ratios
FROM workorder w
JOIN production USING (production_id)
WHERE w.state = 'done' AND duration_actual > 0 AND duration_expected > 0
GROUP BY company_id, w.name
