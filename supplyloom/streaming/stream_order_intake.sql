WITH judged AS (
    SELECT *, CASE
        WHEN NOT has_header THEN
            if((SELECT max(order_timestamp)::DATE FROM order_header) - pricing_date > 90,
                'expired', 'waiting')
        WHEN (customer_id IN (SELECT partner_id FROM partner_master WHERE partner_type = 'dealer'))
            IS NOT TRUE THEN 'not_dealer'
        WHEN (product_id IN (SELECT product_id FROM item_master)) IS NOT TRUE THEN 'unknown_product'
        WHEN selling_price_ex_tax IS NULL THEN 'unpriced'
        ELSE 'accepted' END AS status
    FROM $order_lines_with_price
)
SELECT order_id, line_number, product_id, customer_id, status,
    if(status = 'accepted', round(revenue, 2)::DECIMAL(38, 2), NULL) AS revenue
FROM judged
