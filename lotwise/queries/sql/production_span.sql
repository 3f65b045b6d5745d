-- uses: dated_steps
SELECT production_id, first(date_from ORDER BY seq, workorder_id) AS span_start,
       last(date_to ORDER BY seq, workorder_id) AS span_finish, count(*)::INT AS steps,
       count(date_from)::INT AS booked_steps, span_finish > deadline AS late
FROM dated_steps
JOIN production USING (production_id)
GROUP BY production_id, deadline
