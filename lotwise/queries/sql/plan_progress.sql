-- uses: dated_steps
SELECT plan_id, count(DISTINCT production_id) AS productions, count(*) AS steps, count(date_from) AS booked_steps,
       count(*) FILTER (state = 'done') AS done_steps,
       coalesce(sum(duration_expected) FILTER (state IS DISTINCT FROM 'done'), 0) AS open_minutes,
       min(date_from) AS first_start, max(date_to) AS last_finish
FROM dated_steps
WHERE plan_id IS NOT NULL AND state IS DISTINCT FROM 'cancel'
GROUP BY plan_id
