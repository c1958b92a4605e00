WITH lines AS (
    SELECT order_id, line_number, product_id, quantity AS old_quantity,
        if(partner_type = 'dealer' AND region = 'overseas', 5, 1) AS minimum
    FROM order_item LEFT JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
    LEFT JOIN partner_master ON partner_id = customer_id
)
SELECT * EXCLUDE (minimum), if(old_quantity < minimum, minimum, old_quantity)::DECIMAL(18, 4) AS quantity,
    (old_quantity < minimum) IS TRUE AS changed
FROM lines
