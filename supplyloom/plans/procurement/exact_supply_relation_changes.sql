-- The true counts that approx_supply_relation_changes estimates.
WITH relations AS (
    SELECT DISTINCT supplier_id, material_id,
        unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y')]) AS period
    FROM po_item WHERE supplier_id != '' AND material_id != '' AND order_date IS NOT NULL
), sizes AS (
    SELECT period, count(*) AS size FROM relations GROUP BY 1
), shared AS (
    SELECT a.period AS earlier, b.period AS later, count(*) AS size
    FROM relations a JOIN relations b USING (supplier_id, material_id) GROUP BY 1, 2
)
SELECT a.period AS from_period, b.period AS to_period, coalesce(shared.size, 0) AS kept,
    b.size - kept AS gained, a.size - kept AS lost
FROM sizes a JOIN sizes b ON length(a.period) = length(b.period) AND a.period < b.period
LEFT JOIN shared ON earlier = a.period AND later = b.period
