-- uses: case_lots
SELECT production_id, lot_no, lot_qty AS qty FROM case_lots WHERE production_id IS NOT NULL AND hours IS NULL
