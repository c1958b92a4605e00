WITH lines AS (
    SELECT DISTINCT *, received_date - expected_delivery_date AS days_late FROM po_item
    WHERE supplier_id IS NOT NULL AND order_date IS NOT NULL AND order_status IS DISTINCT FROM 'cancelled'
)
SELECT supplier_id, year(order_date)::INTEGER AS order_year, partner_category,
    count(DISTINCT purchase_order_id) AS purchase_orders, coalesce(sum(line_total_incl_tax), 0) AS spend,
    spend::DOUBLE / nullif(sum(sum(line_total_incl_tax)) OVER (PARTITION BY order_year), 0)::DOUBLE
        AS spend_share,
    count(days_late) AS received_lines,
    count(*) FILTER (days_late <= 0) / nullif(received_lines, 0) AS on_time_rate,
    sum(greatest(days_late, 0)) / nullif(received_lines, 0) AS mean_days_late,
    coalesce(sum(received_quantity) FILTER (days_late IS NOT NULL), 0)::DOUBLE
        / nullif(sum(quantity) FILTER (days_late IS NOT NULL), 0)::DOUBLE AS fill_rate
FROM lines LEFT JOIN partner_master ON partner_id = supplier_id GROUP BY 1, 2, 3
