-- The lots of every case that splits.
-- uses: sized_cases
SELECT *, least(lot, qty - lot_no * lot) AS lot_qty
FROM (
    SELECT *, unnest(range(ceil(round(qty / lot, 9))::BIGINT))::INT AS lot_no
    FROM sized_cases
    WHERE verdict = 'SPLIT'
)
