WITH ids (table_name, id) AS (
    SELECT DISTINCT 'order_header', order_id FROM order_header
    UNION ALL SELECT 'order_item', order_id FROM order_item
    UNION ALL SELECT 'shipment_item', order_id FROM shipment_item
    UNION ALL SELECT 'po_header', purchase_order_id FROM po_header
    UNION ALL SELECT 'po_item', purchase_order_id FROM po_item
    UNION ALL SELECT 'shipment_header', shipment_id FROM shipment_header
    UNION ALL SELECT 'transport_cost', shipment_id FROM transport_cost
), documents AS (
    SELECT table_name, count(*) AS size FROM ids GROUP BY table_name, nullif(trim(id, ' '), '')
), listed (table_name, bucketed_by) AS (
    SELECT unnest(['order_header', 'order_item', 'shipment_item']), 'order_id'
    UNION ALL SELECT unnest(['po_header', 'po_item']), 'purchase_order_id'
    UNION ALL SELECT unnest(['shipment_header', 'transport_cost']), 'shipment_id'
)
SELECT table_name, bucketed_by, coalesce(sum(size), 0)::BIGINT AS row_count,
    count(size) AS documents, max(size) AS largest_document
FROM listed LEFT JOIN documents USING (table_name) GROUP BY ALL
