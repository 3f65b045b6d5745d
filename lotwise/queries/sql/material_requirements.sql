-- uses: component_demand
WITH weekly AS (
    SELECT company_id, component_id, date_trunc('week', greatest(planned_start, TIMESTAMP '2024-07-01'))::DATE AS week,
           sum(d.qty * (p.qty - coalesce(qty_produced, 0)) / p.qty) AS qty, count(*) AS productions
    FROM component_demand d
    JOIN production p USING (production_id)
    WHERE d.qty > 0 AND state IN ('draft', 'confirmed', 'progress') AND p.qty > 0 AND coalesce(qty_produced, 0) < p.qty
    GROUP BY company_id, component_id, week
)
SELECT *, sum(qty) OVER (PARTITION BY company_id, component_id ORDER BY week) AS cumulative_qty FROM weekly
