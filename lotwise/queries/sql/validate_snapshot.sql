WITH mentions (table_name, record_id, kind, id) AS (
    SELECT 'sale_order_line', line_id, unnest(['ORDER', 'PRODUCT']), unnest([order_id, product_id]) FROM sale_order_line
    UNION SELECT 'merge_selection', batch_id, unnest(['ORDER', 'BATCH']), unnest([order_id, batch_id]) FROM merge_selection
    UNION SELECT 'product', product_id, 'COMPANY', company_id FROM product
    UNION SELECT 'workcenter', workcenter_id, 'COMPANY', company_id FROM workcenter
    UNION SELECT 'bom', bom_id, 'PRODUCT', product_id FROM bom
    UNION SELECT 'booking', booking_id, 'WORKCENTER', workcenter_id FROM booking
    UNION SELECT 'bom_operation', operation_id, unnest(['BOM', 'WORKCENTER']), unnest([bom_id, workcenter_id])
          FROM bom_operation
    UNION SELECT 'production', production_id, unnest(['PRODUCT', 'COMPANY', 'BOM']),
                 unnest([product_id, company_id, bom_id])
          FROM production
    UNION SELECT 'workorder', workorder_id, unnest(['WORKCENTER', 'PRODUCTION', 'OPERATION', 'BOOKING']),
                 unnest([workcenter_id, production_id, operation_id, booking_id])
          FROM workorder
), records (kind, id) AS (
    SELECT 'ORDER', order_id FROM sale_order
    UNION SELECT 'BATCH', batch_id FROM merge_batch
    UNION SELECT 'PRODUCT', product_id FROM product
    UNION SELECT 'COMPANY', company_id FROM company
    UNION SELECT 'BOM', bom_id FROM bom
    UNION SELECT 'WORKCENTER', workcenter_id FROM workcenter
    UNION SELECT 'PRODUCTION', production_id FROM production
    UNION SELECT 'OPERATION', operation_id FROM bom_operation
    UNION SELECT 'BOOKING', booking_id FROM booking
)
SELECT table_name, record_id, 'UNKNOWN_' || kind AS problem
FROM mentions ANTI JOIN records USING (kind, id)
WHERE id IS NOT NULL
UNION SELECT 'production', production_id, 'BAD_REFERENCE' FROM production WHERE reference NOT IN ('a', 'b', 'c')
UNION SELECT 'bom', bom_id, 'BAD_YIELD' FROM bom WHERE qty <= 0
UNION SELECT 'booking', booking_id, 'BAD_INTERVAL' FROM booking WHERE date_to < date_from
UNION SELECT 'workcenter', workcenter_id, 'BAD_RATE' FROM workcenter
      WHERE coalesce(capacity, 0) <= 0 OR coalesce(time_efficiency, 0) <= 0
