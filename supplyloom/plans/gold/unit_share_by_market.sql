SELECT strftime(order_timestamp, '%Y-%m') AS year_month, region, country,
    coalesce(sum(quantity), 0) AS total_units,
    coalesce(sum(quantity) FILTER (starts_with(item_hierarchy, 'EV/')), 0) AS ev_units,
    coalesce(sum(quantity) FILTER (detail_category = 'ADAS'), 0) AS safety_units,
    round(1e6 * ev_units / nullif(total_units, 0)) / 1e6 AS ev_unit_share,
    round(1e6 * safety_units / nullif(total_units, 0)) / 1e6 AS safety_unit_share
FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id)
LEFT JOIN item_master USING (product_id) LEFT JOIN partner_master ON partner_id = customer_id
WHERE order_timestamp IS NOT NULL GROUP BY 1, 2, 3
