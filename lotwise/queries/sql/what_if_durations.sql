-- uses: converted_orders, stored_steps
WITH cases AS (
    SELECT production_id, uom_units, product_units, unnest(range(1, 7))::INT AS case_no,
           unnest([1, 10, 100, qty * 0.5, qty, qty * 2]) AS qty
    FROM converted_orders
), timed AS (
    SELECT production_id, case_no,
           setup + ceil(round(qty * uom_units / product_units / capacity, 9)) * cycle_time * 100 / efficiency AS minutes
    FROM cases
    JOIN stored_steps USING (production_id)
    WHERE setup IS NOT NULL
)
SELECT production_id, case_no, qty,
       CASE WHEN count(minutes) = count(timed.case_no) THEN round(coalesce(sum(minutes), 0), 6) END AS minutes
FROM cases
LEFT JOIN timed USING (production_id, case_no)
GROUP BY production_id, case_no, qty
