WITH keys (table_name, key_value, copies, versions) AS (
    SELECT 'order_header', order_id, count(*), count(DISTINCT t) FROM order_header t GROUP BY order_id
    UNION ALL SELECT 'order_item', concat_ws('|', order_id, line_number), count(*), count(DISTINCT t)
    FROM order_item t GROUP BY order_id, line_number
    UNION ALL SELECT 'price_condition', price_condition_id, count(*), count(DISTINCT t)
    FROM price_condition t GROUP BY price_condition_id
    UNION ALL SELECT 'shipment_item', concat_ws('|', shipment_id, order_id, line_number), count(*),
        count(DISTINCT t)
    FROM shipment_item t GROUP BY shipment_id, order_id, line_number
    UNION ALL SELECT 'transport_cost', cost_id, count(*), count(DISTINCT t)
    FROM transport_cost t GROUP BY cost_id
    UNION ALL SELECT 'po_item', concat_ws('|', purchase_order_id, line_number), count(*), count(DISTINCT t)
    FROM po_item t GROUP BY purchase_order_id, line_number
    UNION ALL SELECT 'payroll', payroll_id, count(*), count(DISTINCT t) FROM payroll t GROUP BY payroll_id
)
SELECT * FROM keys WHERE copies > 1
