WITH blocks AS (
    SELECT item, coalesce(sum(amount), 0) AS exact
    FROM (VALUES ('revenue'), ('direct_materials'), ('indirect_materials'), ('manufacturing_pay'),
        ('other_pay'), ('transport')) listed (item)
    LEFT JOIN $ledger_entries USING (item) GROUP BY item
), totals AS (
    SELECT sum(exact) FILTER (item = 'revenue') AS revenue,
        sum(exact) FILTER (item IN ('direct_materials', 'manufacturing_pay', 'transport')) AS cogs,
        sum(exact) FILTER (item IN ('indirect_materials', 'other_pay')) AS sga
    FROM blocks
), items AS (
    SELECT item, exact, item <> 'revenue' AS is_cost FROM blocks
    UNION ALL SELECT 'cogs', cogs, false FROM totals
    UNION ALL SELECT 'sga', sga, false FROM totals
    UNION ALL SELECT 'gross_profit', revenue - cogs, false FROM totals
    UNION ALL SELECT 'operating_profit', revenue - cogs - sga, false FROM totals
)
SELECT item, round(exact, 2)::DECIMAL(38, 2) AS amount,
    exact::VARCHAR::DOUBLE / nullif(revenue, 0)::VARCHAR::DOUBLE AS revenue_share,
    if(is_cost, exact::VARCHAR::DOUBLE / nullif(cogs + sga, 0)::VARCHAR::DOUBLE, NULL) AS cost_share
FROM items, totals
