SELECT year_month, round(sum(revenue), 2) AS total_revenue,
    round(sum(equipped), 2) AS safety_equipped_revenue,
    round(sum(equipped)::DOUBLE / nullif(sum(revenue), 0)::DOUBLE, 6) AS safety_equipment_adoption_rate
FROM $classified_revenue GROUP BY 1
