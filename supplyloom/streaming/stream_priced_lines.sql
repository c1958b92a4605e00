-- All rows arrive together, so no line has run out of time yet.
SELECT order_id, line_number, product_id, customer_id, location_id, year_month,
    CASE WHEN NOT has_header THEN 'waiting' WHEN selling_price_ex_tax IS NULL THEN 'unpriced'
        ELSE 'priced' END AS status,
    round(revenue, 2)::DECIMAL(38, 2) AS revenue
FROM $order_lines_with_price
