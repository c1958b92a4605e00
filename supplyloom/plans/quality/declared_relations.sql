-- Each relation with the kind of parent that lists its keys.
SELECT * FROM (
    VALUES ('order_header.location_id', 'location'), ('bom_master.site_id', 'location'),
        ('order_header.customer_id', 'dealer'), ('price_condition.customer_id', 'partner'),
        ('po_item.supplier_id', 'partner'), ('bom_master.supplier_id', 'partner'),
        ('order_item.product_id', 'product'), ('price_condition.product_id', 'product'),
        ('bom_master.product_id', 'product'), ('bom_master.component_product_id', 'product'),
        ('order_item.order_id', 'order'), ('shipment_item.order_id', 'order'),
        ('transport_cost.shipment_id', 'shipment')
) relations (relation, parent)
