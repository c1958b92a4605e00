WITH entries AS (
    SELECT customer_id, revenue AS sales FROM $order_lines_with_price WHERE revenue IS NOT NULL
    UNION ALL BY NAME
    SELECT (SELECT min(customer_id) FROM shipment_item s WHERE s.shipment_id = c.shipment_id)
        AS customer_id, cost_type, cost_amount
    FROM transport_cost c
)
SELECT customer_id, round(coalesce(sum(sales), 0), 2) AS revenue,
    coalesce(sum(cost_amount), 0) AS transport_cost,
    coalesce(sum(cost_amount) FILTER (cost_type = 'expedite'), 0) AS expedite_cost,
    coalesce(sum(cost_amount), 0)::DOUBLE / nullif(sum(sales), 0)::VARCHAR::DOUBLE
        AS transport_to_revenue
FROM entries WHERE customer_id IS NOT NULL GROUP BY 1
