SELECT year_month, round(coalesce(sum(amount) FILTER (item = 'revenue'), 0), 2) AS revenue,
    round(coalesce(sum(amount) FILTER (item = 'direct_materials'), 0), 2) AS direct_materials,
    round(coalesce(sum(amount) FILTER (item = 'indirect_materials'), 0), 2) AS indirect_materials,
    round(coalesce(sum(amount) FILTER (item = 'manufacturing_pay'), 0), 2) AS manufacturing_pay,
    round(coalesce(sum(amount) FILTER (item = 'other_pay'), 0), 2) AS other_pay,
    round(coalesce(sum(amount) FILTER (item = 'transport'), 0), 2) AS transport
FROM $ledger_entries WHERE year_month IS NOT NULL GROUP BY 1
