WITH months AS (
    SELECT year_month, coalesce(sum(amount) FILTER (item = 'revenue'), 0) AS sales,
        coalesce(sum(amount) FILTER (
            item IN ('direct_materials', 'manufacturing_pay', 'transport')), 0) AS goods,
        coalesce(sum(amount) FILTER (item IN ('indirect_materials', 'other_pay')), 0) AS overhead
    FROM $ledger_entries WHERE year_month IS NOT NULL GROUP BY 1
)
SELECT year_month, round(sales, 2) AS revenue, round(goods, 2) AS cogs, round(overhead, 2) AS sga,
    round(sales - goods, 2) AS gross_profit, round(sales - goods - overhead, 2) AS operating_profit,
    (sales - goods - overhead)::VARCHAR::DOUBLE / nullif(sales, 0)::VARCHAR::DOUBLE AS operating_margin
FROM months
