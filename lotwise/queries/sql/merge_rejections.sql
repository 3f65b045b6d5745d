-- uses: picked_orders
WITH offences AS (
    SELECT *, 1 AS severity, 'UNCONFIRMED' AS reason FROM picked_orders WHERE state IS DISTINCT FROM 'sale'
    UNION ALL
    SELECT *, 2, 'ALREADY_MERGED' FROM picked_orders WHERE merged
    UNION ALL
    SELECT *, 3, 'OVERLAPPING_BATCH' FROM picked_orders QUALIFY count(*) OVER (PARTITION BY order_id) > 1
)
SELECT batch_id, reason, count(*) AS offenders, string_agg(name, ', ' ORDER BY pos, order_id) AS order_names
FROM offences
GROUP BY batch_id, severity, reason
QUALIFY severity = min(severity) OVER (PARTITION BY batch_id)
