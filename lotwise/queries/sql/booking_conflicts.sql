SELECT DISTINCT a.booking_id AS booking_a, b.booking_id AS booking_b, workcenter_id,
       greatest(a.date_from, b.date_from) AS overlap_from, least(a.date_to, b.date_to) AS overlap_to
FROM booking a
JOIN booking b USING (workcenter_id)
WHERE a.booking_id < b.booking_id AND overlap_from < overlap_to
