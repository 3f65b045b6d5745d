-- uses: dated_steps
SELECT workorder_id, production_id, state FROM dated_steps WHERE date_from IS NULL
