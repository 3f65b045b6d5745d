SELECT production_id, cutting_notes, sewing_notes, packing_notes FROM production LEFT JOIN bom USING (bom_id)
