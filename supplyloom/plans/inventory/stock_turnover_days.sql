SELECT *, (30 * stock)::DOUBLE / demand::DOUBLE AS turnover_days,
    CASE WHEN 30 * stock < 35 * demand THEN 'below' WHEN 30 * stock > 50 * demand THEN 'above'
        ELSE 'within' END AS target_band
FROM $monthly_demand JOIN $month_end_stock USING (product_id, location_id, year_month)
WHERE demand > 0
