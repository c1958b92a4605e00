SELECT year_month, location_id, count(selling_price_ex_tax) AS priced_lines,
    count(*) - priced_lines AS unpriced_lines, round(coalesce(sum(revenue), 0), 2) AS revenue
FROM $order_lines_with_price WHERE year_month IS NOT NULL GROUP BY 1, 2
