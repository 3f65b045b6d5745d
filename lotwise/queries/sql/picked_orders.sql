-- The distinct orders of every known batch.
SELECT s.batch_id, s.order_id, min(s.pos) AS pos, coalesce(o.name, s.order_id::VARCHAR) AS name, o.state, o.merged
FROM merge_selection s
JOIN merge_batch USING (batch_id)
LEFT JOIN sale_order o ON o.order_id = s.order_id
GROUP BY s.batch_id, s.order_id, o.name, o.state, o.merged
