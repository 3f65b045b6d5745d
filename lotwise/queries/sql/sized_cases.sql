-- The lot size and verdict of every case. The search doubles its stride while lots fit and halves it
-- when they do not, once from the first guess and once from a lot of 1.
-- uses: sizing_cases
WITH RECURSIVE seeded AS MATERIALIZED (
    SELECT *, row_number() OVER () AS case_id,
           CASE WHEN unit_minutes > 0 THEN trunc(budget / unit_minutes) END AS whole,
           CASE WHEN min_capacity > 0 AND min_capacity < 1 AND min_capacity > qty
                THEN min_capacity * ceil(whole / min_capacity) ELSE whole END AS seed
    FROM sizing_cases
), search AS (
    SELECT case_id, unnest([true, false]) AS from_seed, unnest([seed, 1]) AS origin, -1::BIGINT AS k, 1::BIGINT AS stride
    FROM seeded
    WHERE seed IS NOT NULL AND NOT is_void
    UNION ALL
    SELECT case_id, from_seed, origin, if(fits, k + stride, k), if(fits, if(grows, stride * 2, 0), stride // 2)
    FROM (
        SELECT *, round(list_sum([
            s.setup + ceil(round((origin + (k + stride)) * uom_units / product_units / s.capacity, 9))
                * s.cycle_time * 100 / s.efficiency
            FOR s IN steps]), 6) <= budget AS fits
        FROM search JOIN seeded USING (case_id)
        WHERE stride > 0
    )
), found AS (
    SELECT case_id, max(origin + k) FILTER (from_seed) AS upward, max(origin + k) FILTER (NOT from_seed) AS whole_lot
    FROM search WHERE k >= 0 GROUP BY case_id
)
SELECT *, CASE WHEN grows THEN upward END AS lot,
       coalesce(stored_minutes, CASE WHEN steps IS NULL THEN 0 WHEN NOT is_void THEN round(list_sum([
           s.setup + ceil(round(qty / s.capacity, 9)) * s.cycle_time * 100 / s.efficiency FOR s IN steps]), 6)
       END) AS minutes,
       CASE WHEN bom_qty IS NULL THEN 'NO_BOM'
            WHEN bom_qty <= 0 THEN 'BAD_ROUTING'
            WHEN minutes <= budget THEN 'FITS'
            WHEN unit_minutes <= 0 OR steps IS NULL OR is_void THEN 'BAD_ROUTING'
            WHEN upward IS NULL THEN 'SEED_TOO_LONG'
            WHEN NOT grows THEN 'BAD_ROUTING'
            WHEN lot <= 0 THEN 'ZERO_LOT'
            WHEN lot > qty THEN 'LOT_EXCEEDS_QTY'
            ELSE 'SPLIT' END AS verdict
FROM seeded
LEFT JOIN found USING (case_id)
