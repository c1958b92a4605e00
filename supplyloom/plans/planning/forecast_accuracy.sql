WITH issued AS (
    SELECT * FROM demand_forecast
    WHERE forecast_week <= DATE '2025-12-21' AND snapshot_date < forecast_week
        AND p10 IS NOT NULL AND p50 IS NOT NULL AND p90 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, site_id, forecast_week ORDER BY snapshot_date DESC) = 1
), days AS (
    SELECT product_id, location_id, order_timestamp::DATE AS day, sum(quantity) AS quantity
    FROM order_item JOIN (SELECT DISTINCT * FROM order_header) USING (order_id) GROUP BY 1, 2, 3
), weeks AS (
    SELECT f.*, coalesce(sum(quantity), 0) AS actual
    FROM issued f LEFT JOIN days d ON d.product_id = f.product_id AND location_id = site_id
        AND day BETWEEN forecast_week AND forecast_week + 6
    GROUP BY ALL
)
SELECT product_id, site_id, count(*) AS week_count, sum(actual) AS actual_units,
    sum(p50)::DECIMAL(38, 4) AS forecast_units, sum(abs(actual - p50)) AS absolute_error,
    absolute_error::DOUBLE / nullif(actual_units, 0)::DOUBLE AS error_share,
    count(*) FILTER (actual BETWEEN p10 AND p90) / week_count AS coverage
FROM weeks GROUP BY 1, 2
