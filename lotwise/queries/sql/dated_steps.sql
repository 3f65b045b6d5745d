-- Each work order with the work center and dates of its booking, if that exists.
SELECT w.*, b.workcenter_id AS booked_center, date_from, date_to
FROM workorder w
LEFT JOIN (SELECT DISTINCT * FROM booking) b USING (booking_id)
