-- uses: sized_cases
WITH rescued AS (
    SELECT production_id, qty, CASE WHEN whole_lot >= 1 AND qty >= 1 THEN least(whole_lot, floor(qty)) END AS lot
    FROM sized_cases
    WHERE production_id IS NOT NULL AND hours IS NULL AND verdict = 'SEED_TOO_LONG'
)
SELECT production_id, lot, ceil(round(qty / lot, 9))::BIGINT AS lots, qty - (lots - 1) * lot AS last_qty
FROM rescued
