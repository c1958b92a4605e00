-- The key that each row points to, once for every relation of its table.
SELECT * FROM (
    SELECT 'order_header.location_id', location_id FROM order_header
    UNION ALL SELECT 'bom_master.site_id', site_id FROM bom_master
    UNION ALL SELECT 'order_header.customer_id', customer_id FROM order_header
    UNION ALL SELECT 'price_condition.customer_id', nullif(customer_id, 'DEFAULT') FROM price_condition
    UNION ALL SELECT 'po_item.supplier_id', supplier_id FROM po_item
    UNION ALL SELECT 'bom_master.supplier_id', supplier_id FROM bom_master
    UNION ALL SELECT 'order_item.product_id', product_id FROM order_item
    UNION ALL SELECT 'price_condition.product_id', product_id FROM price_condition
    UNION ALL SELECT 'bom_master.product_id', product_id FROM bom_master
    UNION ALL SELECT 'bom_master.component_product_id', component_product_id FROM bom_master
    UNION ALL SELECT 'order_item.order_id', order_id FROM order_item
    UNION ALL SELECT 'shipment_item.order_id', order_id FROM shipment_item
    UNION ALL SELECT 'transport_cost.shipment_id', shipment_id FROM transport_cost
) children (relation, id)
