-- uses: split_productions
SELECT production_id, lot_no, qty FROM split_productions
