SELECT strftime(billing_date, '%Y-%m') AS year_month, location_id, count(*) AS cost_lines,
    coalesce(sum(cost_amount), 0) AS total_cost,
    coalesce(sum(cost_amount) FILTER (cost_type = 'expedite'), 0) AS expedite_cost,
    round(1e6 * expedite_cost / nullif(total_cost, 0)) / 1e6 AS expedite_share
FROM (SELECT DISTINCT * FROM transport_cost) WHERE billing_date IS NOT NULL GROUP BY 1, 2
