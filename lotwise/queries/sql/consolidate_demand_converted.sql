-- uses: batch_lines
SELECT batch_id, product_id, sum(qty) AS plain_qty,
       sum(qty * coalesce(uom_units, product_units)) / product_units AS converted_qty,
       count(*) FILTER (uom_units <> product_units) AS converted_lines
FROM batch_lines
GROUP BY batch_id, product_id, product_units
