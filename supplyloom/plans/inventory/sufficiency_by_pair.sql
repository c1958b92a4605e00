SELECT product_id, location_id, count(*) AS demand_months,
    count(*) FILTER (stock >= demand) AS sufficient_months,
    demand_months - sufficient_months AS insufficient_months,
    sufficient_months / demand_months AS sufficiency_rate
FROM $inventory_sufficiency_validation WHERE demand <> 0 GROUP BY 1, 2
