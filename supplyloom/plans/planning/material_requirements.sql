SELECT printf('PO-%d-%06d', year(order_date),
        row_number() OVER (ORDER BY order_id, line_number, bom_id, quantity)) AS purchase_order_id,
    order_id, line_number, product_id, site_id, bom_id, material_id, quantity, order_date,
    order_date + 7 AS expected_delivery_date, order_date + 5 AS ship_date
FROM $component_needs
