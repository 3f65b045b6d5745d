-- uses: batch_lines
SELECT batch_id, product_id, (row_number() OVER (PARTITION BY batch_id ORDER BY product_id))::INT AS line_no,
       sum(qty) AS qty, count(*) AS lines
FROM batch_lines
GROUP BY batch_id, product_id
