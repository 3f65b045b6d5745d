WITH days AS (
    SELECT DISTINCT *, unnest(range(date_trunc('day', date_from), date_to, INTERVAL 1 DAY)) AS midnight
    FROM booking
    WHERE workcenter_id IS NOT NULL AND date_from < date_to
), pieces AS (
    SELECT *, (epoch_us(least(date_to, midnight + INTERVAL 1 DAY)) - epoch_us(greatest(date_from, midnight))) AS length
    FROM days
)
SELECT workcenter_id, midnight::DATE AS day, count(*) AS bookings, sum(length) / 60e6 AS minutes,
       sum(if(time_type = 'leave', length, 0)) / 60e6 AS leave_minutes
FROM pieces
GROUP BY workcenter_id, day
