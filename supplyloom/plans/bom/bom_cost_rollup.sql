WITH prices AS (
    SELECT material_id AS item,
        sum(quantity::DECIMAL(38, 4) * unit_price_ex_tax)::DOUBLE / sum(quantity)::DOUBLE AS price
    FROM po_item WHERE material_type = 'direct' AND quantity > 0 AND unit_price_ex_tax IS NOT NULL
    GROUP BY 1
), costs AS (
    SELECT site_id, parent, sum(quantity * coalesce(price, 0)) AS material_cost,
        count(price) = count(*) AS fully_priced
    FROM $bom_chains LEFT JOIN prices USING (item) GROUP BY 1, 2
)
SELECT site_id, parent AS product_id, material_cost, fully_priced
FROM (SELECT DISTINCT site_id, parent FROM $bom_links) LEFT JOIN costs USING (site_id, parent)
