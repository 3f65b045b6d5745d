SELECT DISTINCT booking_id, workcenter_id, date_from, date_to, name, time_type
FROM booking
ANTI JOIN (
    SELECT booking_id
    FROM workorder w
    JOIN production p USING (production_id)
    WHERE w.state IN ('pending', 'waiting', 'ready') AND p.state IN ('confirmed', 'progress')
) USING (booking_id)
