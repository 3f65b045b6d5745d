SELECT production_id, p.name, qty
FROM production p
JOIN company USING (company_id)
WHERE state = 'draft' AND split_done IS NOT TRUE AND split_enabled
