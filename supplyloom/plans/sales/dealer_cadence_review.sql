WITH placed AS (
    SELECT DISTINCT order_id, customer_id, year(order_timestamp) * 12 + month(order_timestamp) AS month
    FROM order_header WHERE order_timestamp IS NOT NULL
), calendar AS (
    SELECT unnest(generate_series(min(month), max(month))) AS month FROM placed
), dealers AS (
    SELECT partner_id AS customer_id, region, if(region = 'domestic', 4, 1) AS fewest,
        if(region = 'domestic', 8, 2) AS most
    FROM partner_master WHERE partner_type = 'dealer' AND region IN ('domestic', 'overseas')
), months AS (
    SELECT d.*, c.month, count(order_id) AS orders
    FROM dealers d LEFT JOIN calendar c ON true
    LEFT JOIN placed p ON p.customer_id = d.customer_id AND p.month = c.month GROUP BY ALL
), stretches AS (
    SELECT *, count(*) FILTER (orders >= fewest) OVER (PARTITION BY customer_id ORDER BY month) AS stretch,
        sum(orders) OVER (PARTITION BY customer_id ORDER BY month DESC) AS orders_since
    FROM months
), runs AS (
    SELECT *, count(month) FILTER (orders < fewest) OVER (PARTITION BY customer_id, stretch) AS run
    FROM stretches
)
SELECT customer_id, region, count(month) FILTER (orders < fewest) AS months_below,
    count(month) FILTER (orders BETWEEN fewest AND most) AS months_within,
    count(month) FILTER (orders > most) AS months_above, max(run) AS longest_run_below,
    count(month) FILTER (orders_since = 0) AS silent_months,
    CASE WHEN sum(orders) = 0 THEN 'no_orders' WHEN avg(nullif(orders, 0)) < fewest THEN 'below'
        WHEN avg(nullif(orders, 0)) > most THEN 'above' ELSE 'within' END AS verdict
FROM runs GROUP BY customer_id, region, fewest, most
