-- uses: dated_steps
WITH finished AS (
    SELECT *, (epoch_us(finished_at) - epoch_us(date_to)) / 60e6 AS delay,
           duration_actual > 0 AND duration_expected > 0 AS is_clocked
    FROM dated_steps
    WHERE state = 'done' AND workcenter_id IS NOT NULL AND delay IS NOT NULL
)
SELECT workcenter_id, date_trunc('week', finished_at)::DATE AS week, count(*) AS steps,
       count(*) FILTER (delay > 60) AS late_steps, median(delay) AS median_delay,
       sum(duration_actual) FILTER (is_clocked) / sum(duration_expected) FILTER (is_clocked) AS time_ratio
FROM finished
GROUP BY workcenter_id, week
