SELECT production_id, o.name, p.name AS product_name, o.qty, o.uom,
       (SELECT coalesce(list(w.name ORDER BY w.seq, workorder_id), [])
        FROM workorder w WHERE w.production_id = o.production_id) AS route,
       coalesce(list_sort(list_distinct([entry.component_id FOR entry IN components])), []) AS component_ids,
       cutting_notes, sewing_notes, packing_notes
FROM production o
LEFT JOIN product p USING (product_id)
LEFT JOIN bom USING (bom_id)
