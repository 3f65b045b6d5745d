-- uses: added_lots
SELECT lot_id AS production_id, a.production_id AS parent_id, 'Lot ' || lot_no || ' split from ' || parent_name AS message
FROM added_lots a
