-- Every dated order line with every row of its plant's bill.
SELECT order_id, line_number, i.product_id, b.site_id, bom_id, component_product_id AS material_id,
    b.supplier_id, order_timestamp::DATE AS order_date,
    coalesce(trunc(i.quantity::DECIMAL(38, 4) * component_quantity_per), 0)::BIGINT AS quantity
FROM order_item i JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
LEFT JOIN partner_master ON partner_id = location_id
JOIN bom_master b ON b.product_id = i.product_id
    AND b.site_id = if(partner_category = 'manufacturing_plant', location_id, 'S000000')
WHERE order_timestamp IS NOT NULL
