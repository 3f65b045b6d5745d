SELECT product_id, count(DISTINCT line_id) AS lines, (sum(lines) OVER ())::BIGINT AS total_lines
FROM sale_order_line
WHERE product_id IS NOT NULL
GROUP BY product_id
QUALIFY lines * 500 >= total_lines
