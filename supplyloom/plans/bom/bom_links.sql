SELECT site_id, product_id AS parent, component_product_id AS component,
    component_quantity_per::DOUBLE AS per_parent, supplier_id, is_critical
FROM bom_master
WHERE site_id IS NOT NULL AND product_id IS NOT NULL AND component_product_id IS NOT NULL
    AND component_quantity_per IS NOT NULL
