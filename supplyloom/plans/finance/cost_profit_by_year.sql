WITH years AS (
    SELECT try_cast(left(year_month, 4) AS INTEGER) AS year,
        sum(if(item = 'revenue', amount, 0)) AS revenue,
        sum(if(item = 'direct_materials', amount, 0)) AS direct_materials,
        sum(if(item = 'indirect_materials', amount, 0)) AS indirect_materials,
        sum(if(item = 'manufacturing_pay', amount, 0)) AS manufacturing_pay,
        sum(if(item = 'other_pay', amount, 0)) AS other_pay,
        sum(if(item = 'transport', amount, 0)) AS transport,
        direct_materials + manufacturing_pay + transport AS cogs, indirect_materials + other_pay AS sga,
        revenue - cogs AS gross_profit, gross_profit - sga AS operating_profit,
        nullif(revenue, 0)::VARCHAR::DOUBLE AS all_revenue,
        nullif(cogs + sga, 0)::VARCHAR::DOUBLE AS all_cost
    FROM $ledger_entries GROUP BY 1 HAVING year IS NOT NULL
)
SELECT year, item, round(exact, 2) AS amount, exact::VARCHAR::DOUBLE / all_revenue AS revenue_share,
    if(item NOT IN ('revenue', 'cogs', 'sga', 'gross_profit', 'operating_profit'),
        exact::VARCHAR::DOUBLE / all_cost, NULL) AS cost_share
FROM years UNPIVOT (exact FOR item IN (COLUMNS(* EXCLUDE (year, all_revenue, all_cost))))
