SELECT production_id, planned_start, greatest(planned_start, TIMESTAMP '2024-07-01') AS earliest_start
FROM production
