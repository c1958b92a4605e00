WITH stock AS (SELECT year_month, sum(worth) AS worth FROM $valued_stock GROUP BY 1),
bought AS (
    SELECT strftime(order_date, '%Y-%m') AS year_month, sum(line_total_incl_tax) AS cogs
    FROM po_item WHERE material_type = 'direct' GROUP BY 1
)
SELECT year_month, coalesce(cogs, 0) AS monthly_cogs, round(worth, 2) AS inventory_value,
    round((30 * worth)::DOUBLE / nullif(cogs, 0)::DOUBLE, 6) AS inventory_rotation_period
FROM stock LEFT JOIN bought USING (year_month)
