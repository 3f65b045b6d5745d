-- uses: dated_steps
SELECT workorder_id, production_id, lag(workorder_id) OVER route AS predecessor_id,
       (epoch_us(lag(date_to) OVER route) - epoch_us(date_from)) / 60e6 AS early_minutes
FROM dated_steps
WINDOW route AS (PARTITION BY production_id ORDER BY seq, workorder_id)
QUALIFY lag(has_next) OVER route AND early_minutes > 0
