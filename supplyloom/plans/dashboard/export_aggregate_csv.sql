SELECT nullif(material_category, '') AS category, strftime(order_date, '%Y-%m') AS year_month,
    count(line_total_incl_tax) AS value_count, sum(line_total_incl_tax) AS value_sum,
    value_sum::DOUBLE / nullif(value_count, 0) AS value_mean, min(line_total_incl_tax) AS value_min,
    max(line_total_incl_tax) AS value_max
FROM po_item GROUP BY 1, 2
