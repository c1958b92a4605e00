SELECT product_id, count(*) AS bom_rows, count(component_product_id) AS component_rows,
    count(DISTINCT component_product_id) AS components, count(DISTINCT site_id) AS sites
FROM bom_master WHERE product_id IS NOT NULL GROUP BY 1
