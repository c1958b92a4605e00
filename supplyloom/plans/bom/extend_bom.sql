WITH wanted AS (
    SELECT product_id, site_id, prefix || upper(item_group) AS component_product_id, place, quantity
    FROM (
        SELECT product_id, arg_min(site_id, bom_id) AS site_id FROM bom_master
        WHERE site_id IS NOT NULL GROUP BY 1
    ) JOIN item_master USING (product_id), LATERAL (VALUES
        (1, 'INT-SEAT-', CASE item_group WHEN 'compact' THEN 4 WHEN 'minivan' THEN 7 ELSE 5 END),
        (2, 'INT-DASHBOARD-', 1), (3, 'SUS-STRUT-', 2)
    ) parts (place, prefix, quantity)
    WHERE item_group IN ('compact', 'minivan', 'suv', 'premium')
), highest AS (
    SELECT coalesce(max(try_cast(pieces[-1] AS HUGEINT)), 0) AS number
    FROM (SELECT string_split(bom_id, '-') AS pieces FROM bom_master)
    WHERE len(pieces) >= 4 AND regexp_full_match(pieces[-1], '[0-9]+')
), numbered AS (
    SELECT *, ((SELECT number FROM highest) + row_number() OVER (ORDER BY product_id, place))::VARCHAR
        AS digits
    FROM wanted ANTI JOIN bom_master USING (product_id, site_id, component_product_id)
)
SELECT bom_id, product_id, site_id, component_product_id, component_quantity_per, false AS added
FROM bom_master
UNION ALL
SELECT concat_ws('-', 'BOM', product_id, site_id, repeat('0', 3 - length(digits)) || digits),
    product_id, site_id, component_product_id, quantity::DECIMAL(18, 4), true
FROM numbered
