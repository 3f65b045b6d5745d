-- uses: case_lots
WITH timed AS (
    SELECT case_id, sign, sign * round(list_sum([
        s.setup + ceil(round(amount * uom_units / product_units / s.capacity, 9)) * s.cycle_time * 100 / s.efficiency
        FOR s IN steps]), 6) AS minutes
    FROM (SELECT *, unnest([lot_qty, qty]) AS amount, unnest([1, -1]) AS sign FROM case_lots WHERE hours IS NOT NULL)
    WHERE sign = 1 OR lot_no = 0
), costs AS (
    SELECT case_id, count(*) - 1 AS lots, round(sum(minutes), 6) AS extra FROM timed GROUP BY case_id
)
SELECT company_id, hours, count(*) FILTER (verdict = 'FITS') AS fitting,
       count(*) FILTER (verdict = 'SPLIT') AS splitting,
       count(*) FILTER (verdict NOT IN ('FITS', 'SPLIT', 'NO_BOM')) AS refused,
       coalesce(sum(lots), 0)::BIGINT AS lots, coalesce(sum(extra), 0) AS extra_minutes
FROM (SELECT company_id, unnest([2, 4, 8, 12, 24]) AS hours FROM company)
LEFT JOIN sized_cases USING (company_id, hours)
LEFT JOIN costs USING (case_id)
GROUP BY company_id, hours
