SELECT partner_id AS customer_id, product_id, market
FROM partner_master JOIN $product_markets
    ON market = CASE region WHEN 'domestic' THEN 'domestic' WHEN 'overseas' THEN 'export' END
WHERE partner_type = 'dealer'
