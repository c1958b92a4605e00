SELECT c.site_id, c.parent AS product_id, item AS component_product_id,
    sum(quantity) AS quantity_per_unit, count(*) AS path_count, max(depth) AS max_depth
FROM $bom_chains c ANTI JOIN $bom_links l ON l.site_id = c.site_id AND l.component = c.parent
GROUP BY 1, 2, 3
