WITH critical AS (
    SELECT site_id, parent AS item, supplier_id FROM $bom_links
    WHERE is_critical = 'yes' AND supplier_id IS NOT NULL
), dependent (site_id, product_id, supplier_id) AS (
    SELECT * FROM critical
    UNION SELECT site_id, parent, supplier_id FROM critical JOIN $bom_descendants USING (site_id, item)
), ordered AS (
    SELECT location_id AS site_id, product_id, sum(quantity) AS units
    FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id) GROUP BY 1, 2
)
SELECT supplier_id, count(*) AS dependent_pairs, count(DISTINCT site_id) AS sites,
    coalesce(sum(units), 0) AS exposed_units
FROM dependent LEFT JOIN ordered USING (site_id, product_id) GROUP BY 1
