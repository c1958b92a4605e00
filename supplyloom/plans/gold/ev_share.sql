SELECT year_month, round(sum(revenue), 2) AS total_revenue, round(sum(electric), 2) AS ev_revenue,
    round(sum(electric)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE, 6) AS ev_sales_share
FROM $classified_revenue GROUP BY 1
