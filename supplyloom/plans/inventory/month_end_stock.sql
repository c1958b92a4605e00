SELECT product_id, location_id, year_month, coalesce(sum(inventory_quantity), 0) AS stock
FROM inventory_record WHERE record_type = 'month_end' GROUP BY 1, 2, 3
