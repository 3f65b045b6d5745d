SELECT production_id, split_enabled IS TRUE AS split_enabled, coalesce(split_hours, 0) * 60 AS budget_minutes
FROM production
LEFT JOIN company USING (company_id)
