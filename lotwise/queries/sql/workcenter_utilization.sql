-- uses: shift_pieces
SELECT workcenter_id, piece_from::DATE AS day, sum(length) / 60e6 AS shift_minutes,
       sum(if(is_booked, length, 0)) / 60e6 AS booked_minutes, sum(if(is_down, length, 0)) / 60e6 AS downtime_minutes,
       booked_minutes / shift_minutes AS utilization
FROM shift_pieces
GROUP BY workcenter_id, day
