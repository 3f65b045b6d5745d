SELECT a.booking_id, workcenter_id, count(DISTINCT b.booking_id) AS clashes,
       first(b.booking_id ORDER BY b.created_at, b.booking_id) AS oldest_booking_id
FROM booking a
JOIN booking b USING (workcenter_id)
WHERE (b.created_at, b.booking_id) < (a.created_at, a.booking_id)
    AND greatest(a.date_from, b.date_from) < least(a.date_to, b.date_to)
GROUP BY a.booking_id, workcenter_id
