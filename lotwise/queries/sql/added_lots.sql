-- The lots that the split adds, with their keys.
-- uses: split_productions, highest_keys
SELECT *, (SELECT production_id FROM highest_keys) + row_number() OVER (ORDER BY production_id, lot_no) AS lot_id
FROM split_productions
WHERE lot_no > 0
