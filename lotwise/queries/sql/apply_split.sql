-- uses: added_lots
SELECT p.* REPLACE (coalesce(l.qty, p.qty) AS qty, coalesce(l.split_done, p.split_done) AS split_done)
FROM production p
LEFT JOIN split_productions l ON l.production_id = p.production_id AND l.lot_no = 0
UNION ALL
SELECT p.* REPLACE (lot_id AS production_id, p.name || '-' || lot_no AS name, l.qty AS qty, 0 AS qty_produced,
                    false AS split_done, p.production_id AS parent_id)
FROM production p
JOIN added_lots l ON l.production_id = p.production_id
