-- What each sales order of a batch needs of each product.
-- uses: batch_lines
SELECT batch_id, product_id, order_id, sum(qty) AS qty
FROM batch_lines
GROUP BY batch_id, product_id, order_id
HAVING sum(qty) > 0
