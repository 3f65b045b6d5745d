-- uses: sized_cases
SELECT production_id, seed,
       CASE WHEN NOT is_void THEN round(list_sum([
           s.setup + ceil(round(seed * uom_units / product_units / s.capacity, 9)) * s.cycle_time * 100 / s.efficiency
           FOR s IN steps]), 6) END AS seed_minutes
FROM sized_cases
WHERE production_id IS NOT NULL AND hours IS NULL
