-- Dated, priced lines, with the parts of their revenue that are electric and safety-equipped.
SELECT year_month, location_id, customer_id, revenue,
    if(starts_with(item_hierarchy, 'EV/'), revenue, 0) AS electric,
    if(detail_category = 'ADAS', revenue, 0) AS equipped
FROM $order_lines_with_price LEFT JOIN item_master USING (product_id)
WHERE revenue IS NOT NULL AND year_month IS NOT NULL
