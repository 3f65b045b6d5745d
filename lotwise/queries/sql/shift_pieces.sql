-- Working time, cut wherever a shift, a booking or a day begins or ends, with what covers each piece.
WITH shifts AS (
    SELECT * FROM (SELECT workcenter_id, unnest(shifts, recursive := true) FROM workcenter) WHERE date_from < date_to
), cuts AS (
    SELECT workcenter_id, unnest([date_from, date_to]) AS cut FROM shifts
    UNION
    SELECT workcenter_id, unnest([date_from, date_to]) FROM booking
    UNION
    SELECT workcenter_id, unnest(range(date_trunc('day', date_from), date_to, INTERVAL 1 DAY)) FROM shifts
), pieces AS (
    SELECT workcenter_id, cut AS piece_from, lead(cut) OVER (PARTITION BY workcenter_id ORDER BY cut) AS piece_to
    FROM cuts
)
SELECT p.workcenter_id, piece_from, piece_to, epoch_us(piece_to) - epoch_us(piece_from) AS length,
       count(booking_id) > 0 AS is_booked, count(*) FILTER (time_type = 'leave') > 0 AS is_down
FROM pieces p
SEMI JOIN shifts s ON s.workcenter_id = p.workcenter_id AND s.date_from <= piece_from AND piece_from < s.date_to
LEFT JOIN booking b ON b.workcenter_id = p.workcenter_id AND b.date_from <= piece_from AND piece_from < b.date_to
GROUP BY p.workcenter_id, piece_from, piece_to
