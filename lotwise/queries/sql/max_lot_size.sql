-- uses: sized_cases
SELECT production_id, budget AS budget_minutes, unit_minutes, seed, lot
FROM sized_cases
WHERE production_id IS NOT NULL AND hours IS NULL AND bom_qty IS NOT NULL
