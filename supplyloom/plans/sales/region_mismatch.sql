SELECT order_id, line_number, product_id, customer_id, market, region
FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
JOIN $product_markets USING (product_id) JOIN partner_master ON partner_id = customer_id
WHERE market = 'domestic' AND region = 'overseas' OR market = 'export' AND region = 'domestic'
