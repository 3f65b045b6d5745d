SELECT production_id, round(coalesce(sum(duration_expected), 0), 6) AS stored_minutes
FROM production
LEFT JOIN workorder USING (production_id)
GROUP BY production_id
