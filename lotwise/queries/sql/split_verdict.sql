-- uses: sized_cases
SELECT production_id, (is_draft AND split_enabled) IS TRUE AS eligible, verdict
FROM sized_cases
WHERE production_id IS NOT NULL AND hours IS NULL
