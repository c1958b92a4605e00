SELECT *, CASE WHEN demand = 0 THEN 'zero_demand' WHEN stock IS NULL THEN 'no_inventory_data'
        WHEN stock < demand THEN 'insufficient' ELSE 'sufficient' END AS status,
    if(status = 'insufficient', demand - stock, NULL) AS shortage
FROM $monthly_demand LEFT JOIN $month_end_stock USING (product_id, location_id, year_month)
