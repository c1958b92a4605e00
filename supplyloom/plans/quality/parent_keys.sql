-- The keys that each kind of parent lists.
SELECT * FROM (
    SELECT 'partner', partner_id FROM partner_master
    UNION SELECT partner_type, partner_id FROM partner_master WHERE partner_type IN ('location', 'dealer')
    UNION SELECT 'product', product_id FROM item_master
    UNION SELECT 'order', order_id FROM order_header
    UNION SELECT 'shipment', shipment_id FROM shipment_item
) parents (parent, id)
