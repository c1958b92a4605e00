SELECT order_id, product_id, quantity, cost_per_unit, quantity::DOUBLE * cost_per_unit AS estimated_cost
FROM (SELECT order_id, product_id, coalesce(sum(quantity), 0) AS quantity FROM order_item GROUP BY 1, 2)
JOIN $unit_cost_by_product USING (product_id)
