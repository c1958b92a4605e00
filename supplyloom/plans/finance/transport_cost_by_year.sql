SELECT year(billing_date)::INTEGER AS billing_year, count(*) AS cost_rows,
    coalesce(sum(cost_amount), 0) AS total,
    coalesce(sum(cost_amount) FILTER (cost_type = 'freight'), 0) AS freight,
    coalesce(sum(cost_amount) FILTER (cost_type = 'expedite'), 0) AS expedite,
    freight::DOUBLE / nullif(total, 0)::DOUBLE AS freight_share,
    expedite::DOUBLE / nullif(total, 0)::DOUBLE AS expedite_share
FROM transport_cost WHERE billing_date IS NOT NULL GROUP BY 1
