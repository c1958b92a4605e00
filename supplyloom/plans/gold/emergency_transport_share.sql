SELECT strftime(billing_date, '%Y-%m') AS year_month,
    coalesce(sum(cost_amount), 0) AS transportation_cost_total,
    coalesce(sum(cost_amount) FILTER (cost_type = 'expedite'), 0) AS emergency_transportation_cost_total,
    round(emergency_transportation_cost_total::DOUBLE / nullif(transportation_cost_total, 0)::DOUBLE, 6)
        AS emergency_transportation_cost_share
FROM transport_cost WHERE billing_date IS NOT NULL GROUP BY 1
