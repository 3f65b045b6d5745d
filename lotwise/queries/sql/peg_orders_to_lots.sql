-- uses: merge_orders, order_needs
WITH supply AS (
    SELECT *, sum(qty) OVER (PARTITION BY batch_id, product_id ORDER BY line_no, lot_no) AS until
    FROM merge_orders
    WHERE qty > 0
), needs AS (
    SELECT *, sum(qty) OVER (PARTITION BY batch_id, product_id ORDER BY commitment_date NULLS LAST, order_id) AS until
    FROM order_needs
    JOIN sale_order USING (order_id)
), shares AS (
    SELECT batch_id, line_no, lot_no, order_id, product_id,
           round(least(s.until, n.until) - greatest(s.until - s.qty, n.until - n.qty), 6) AS qty
    FROM supply s
    JOIN needs n USING (batch_id, product_id)
)
SELECT * FROM shares WHERE qty > 0
