SELECT count(*) AS row_count, count(*) FILTER (material_type = 'direct') AS direct_rows,
    count(*) - count(nullif(material_id, '')) AS empty_material_id,
    count(*) - count(nullif(product_id, '')) AS empty_product_id,
    count(DISTINCT nullif(supplier_id, '')) AS suppliers,
    count(DISTINCT nullif(material_id, '')) AS materials,
    coalesce(sum(line_total_incl_tax), 0) AS total_amount,
    total_amount::DOUBLE / nullif(row_count, 0) AS mean_amount,
    min(ship_date) AS first_ship_date, max(ship_date) AS last_ship_date
FROM po_item
