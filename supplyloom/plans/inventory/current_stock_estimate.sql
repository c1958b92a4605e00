SELECT product_id, location_id, coalesce(product_name, product_id) AS product_name,
    if(demand > 0, demand, stock) AS inventory_quantity,
    if(demand > 0, 'demand', 'previous_stock') AS basis
FROM (SELECT * FROM $monthly_demand WHERE year_month = '2025-12')
FULL JOIN (SELECT * FROM $month_end_stock WHERE year_month = '2025-11') USING (product_id, location_id)
LEFT JOIN item_master USING (product_id)
WHERE demand > 0 OR stock > 0
