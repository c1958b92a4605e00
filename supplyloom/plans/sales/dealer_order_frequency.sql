WITH months AS (
    SELECT customer_id, count(DISTINCT order_id) AS placed FROM order_header
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY customer_id, date_trunc('month', order_timestamp)
)
SELECT customer_id, region, sum(placed)::BIGINT AS order_count, count(*) AS active_months,
    order_count / active_months AS orders_per_month, max(placed) AS peak_month_orders
FROM months LEFT JOIN partner_master ON partner_id = customer_id GROUP BY 1, 2
