WITH counts AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, nullif(supplier_id, '') AS supplier_id,
        nullif(material_id, '') AS part_id, nullif(product_id, '') AS product_id,
        min(material_name) AS part_name, count(DISTINCT purchase_order_id) AS purchase_orders_count,
        count(DISTINCT purchase_order_id) - count(DISTINCT purchase_order_id) FILTER (
            (received_date <= expected_delivery_date) IS NOT TRUE) AS receipts_count
    FROM po_item WHERE order_date IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT year_month, supplier_id, part_id, product_id, partner_name AS supplier_name, part_name,
    product_name, purchase_orders_count, receipts_count,
    round(1e6 * receipts_count / purchase_orders_count) / 1e6 AS inbound_lead_time_compliance_rate
FROM counts LEFT JOIN partner_master ON partner_id = supplier_id LEFT JOIN item_master USING (product_id)
