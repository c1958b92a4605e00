SELECT product_id, location_id, demand, inventory_quantity AS stock,
    (stock >= demand) IS TRUE AS sufficient,
    if(stock IS NULL, demand, greatest(demand - stock, 0)) AS shortage
FROM $monthly_demand LEFT JOIN $stream_current_inventory USING (product_id, location_id)
WHERE year_month = '2025-12'
