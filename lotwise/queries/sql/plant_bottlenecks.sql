-- uses: free_intervals, waiting_steps
WITH free AS (
    SELECT workcenter_id, sum(greatest(
        epoch_us(least(free_to, TIMESTAMP '2024-07-29')) - epoch_us(greatest(free_from, TIMESTAMP '2024-07-01')), 0
    )) / 60e6 AS minutes
    FROM free_intervals
    GROUP BY workcenter_id
), loads AS (
    SELECT company_id, workcenter_id, coalesce(minutes, 0) AS free_minutes, sum(duration_expected) AS waiting_minutes,
           round(free_minutes - waiting_minutes, 4) AS slack_minutes
    FROM waiting_steps
    JOIN workcenter USING (workcenter_id)
    LEFT JOIN free USING (workcenter_id)
    WHERE state IN ('pending', 'waiting', 'ready') AND planned_start < TIMESTAMP '2024-07-29' AND company_id IS NOT NULL
    GROUP BY company_id, workcenter_id, minutes
    HAVING waiting_minutes > 0
)
SELECT company_id, (row_number() OVER (PARTITION BY company_id ORDER BY slack_minutes, workcenter_id))::INT AS rank,
       * EXCLUDE (company_id)
FROM loads
QUALIFY rank <= 3
