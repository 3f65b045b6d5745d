SELECT bom_id, qty AS bom_qty, count(operation_id)::INT AS operations,
       CASE WHEN qty > 0 THEN coalesce(sum(time_cycle), 0) / qty END AS unit_minutes
FROM bom
LEFT JOIN bom_operation USING (bom_id)
GROUP BY bom_id, qty
