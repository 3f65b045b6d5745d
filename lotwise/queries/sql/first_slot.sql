-- uses: candidate_workcenters, free_intervals, waiting_steps
WITH free AS (
    SELECT *, (SELECT count(*) FROM booking b
               WHERE b.workcenter_id = f.workcenter_id AND date_from < date_to AND date_from < free_from) AS run
    FROM free_intervals f
), offered AS (
    SELECT workorder_id, workcenter_id, run, free_to, greatest(round(c.minutes * 60e6), 0)::HUGEINT AS need,
           greatest(free_from, not_before) AS usable_from
    FROM candidate_workcenters c
    JOIN (SELECT workorder_id, not_before FROM waiting_steps) USING (workorder_id)
    JOIN free USING (workcenter_id)
    WHERE c.minutes IS NOT NULL AND free_to > not_before
), worked AS (
    SELECT *, min(usable_from) OVER in_run AS date_from,
           sum(epoch_us(free_to) - epoch_us(usable_from)) OVER in_run - need AS spare
    FROM offered
    WINDOW in_run AS (PARTITION BY workorder_id, workcenter_id, run ORDER BY free_to)
)
SELECT workorder_id, workcenter_id, date_from, free_to - to_microseconds(spare::BIGINT) AS date_to
FROM worked
WHERE spare >= 0
QUALIFY row_number() OVER (PARTITION BY workorder_id, workcenter_id ORDER BY free_to) = 1
