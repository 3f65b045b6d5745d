-- uses: goods_lines
SELECT line_id, order_id, product_id, qty FROM goods_lines
