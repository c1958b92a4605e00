WITH months AS (
    SELECT year_month, coalesce(sum(amount) FILTER (item = 'revenue'), 0) AS sales,
        sales - coalesce(sum(amount) FILTER (item = 'direct_materials'), 0) AS margin,
        coalesce(sum(amount) FILTER (item NOT IN ('revenue', 'direct_materials')), 0) AS expenses
    FROM $ledger_entries WHERE year_month IS NOT NULL AND item <> 'transport' GROUP BY 1
)
SELECT year_month, round(sales, 2) AS revenue, round(margin, 2) AS gross_margin_amount,
    round(expenses, 2) AS operating_expenses, round(margin - expenses, 2) AS ebitda
FROM months
