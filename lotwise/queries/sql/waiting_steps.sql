-- The unbooked work orders of released orders, with the time from which they may be planned.
-- uses: dated_steps
SELECT s.*, planned_start, greatest(planned_start, TIMESTAMP '2024-07-01') AS not_before
FROM dated_steps s
JOIN production p USING (production_id)
WHERE date_from IS NULL AND p.state IN ('confirmed', 'progress')
