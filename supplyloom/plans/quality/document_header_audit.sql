WITH lines (table_name, document_id, header) AS (
    SELECT 'shipment_item', shipment_id, [shipment_timestamp::VARCHAR, location_id, customer_id]
    FROM shipment_item
    UNION ALL
    SELECT 'po_item', purchase_order_id, [order_date::VARCHAR, expected_delivery_date::VARCHAR,
        supplier_id, supplier_name, location_id, currency, order_status,
        order_total_incl_tax::VARCHAR, payment_date::VARCHAR]
    FROM po_item
)
SELECT table_name, document_id, count(*) AS line_rows,
    count(*) FILTER (list_count(header) = 0) AS rows_without_header,
    count(DISTINCT header) FILTER (list_count(header) > 0) AS header_versions,
    CASE header_versions WHEN 0 THEN 'lost' WHEN 1 THEN 'partly_lost' ELSE 'conflicting' END AS finding
FROM lines GROUP BY 1, 2 HAVING header_versions > 1 OR rows_without_header > 0
