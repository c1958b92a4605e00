SELECT year_month, product_id, product_name, round(sales, 2) AS revenue,
    round(margin::DOUBLE / nullif(sales, 0)::DOUBLE, 6) AS gross_margin_rate
FROM $product_margins LEFT JOIN item_master USING (product_id) WHERE product_id <> ''
