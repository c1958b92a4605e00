SELECT component_product_id, count(*) AS bom_rows, count(DISTINCT product_id) AS parents,
    count(DISTINCT site_id) AS sites, count(DISTINCT supplier_id) AS suppliers,
    count(*) FILTER (is_critical = 'yes') > 0 AS critical
FROM bom_master WHERE component_product_id IS NOT NULL GROUP BY 1
