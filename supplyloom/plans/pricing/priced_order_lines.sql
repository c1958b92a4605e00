SELECT order_id, line_number, product_id, customer_id,
    CASE WHEN NOT has_header THEN 'no_header' WHEN is_default THEN 'default'
        WHEN NOT is_default THEN 'dealer' ELSE 'unpriced' END AS price_source,
    price_condition_id, selling_price_ex_tax, round(revenue, 2)::DECIMAL(38, 2) AS revenue
FROM $order_lines_with_price
