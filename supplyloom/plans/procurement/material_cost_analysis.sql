WITH groups AS (
    SELECT 'type' AS breakdown, material_type AS label, count(*) AS line_count,
        coalesce(sum(line_total_incl_tax), 0) AS amount
    FROM po_item WHERE material_type IN ('direct', 'indirect') GROUP BY 2
    UNION ALL
    SELECT 'category', coalesce(material_category, 'unknown'), count(*),
        coalesce(sum(line_total_incl_tax), 0)
    FROM po_item WHERE material_type = 'indirect' GROUP BY 2
)
SELECT *, amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY breakdown), 0)::DOUBLE AS share,
    amount::DOUBLE / (
        SELECT nullif(amount, 0)::DOUBLE FROM groups WHERE breakdown = 'type' AND label = 'direct'
    ) AS ratio_to_direct
FROM groups
