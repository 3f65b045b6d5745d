-- uses: goods_lines
WITH marked AS (
    SELECT *, qty * coalesce(uom_units, product_units) AS base_qty, synced_at > created_at + INTERVAL 24 HOUR AS late
    FROM goods_lines
)
SELECT product_id, created_at::DATE AS day, count(*) FILTER (NOT late) AS lines, sum(if(late, 0, base_qty)) AS qty,
       count(*) FILTER (late) AS late_lines, sum(if(late, base_qty, 0)) AS late_qty
FROM marked
GROUP BY product_id, day
