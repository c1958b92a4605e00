WITH points AS (
    SELECT DISTINCT product_id, site_id, forecast_week, snapshot_date, p AS percentile,
        if(p <= 50, p10 + (p - 10) * 0.025 * (p50 - p10), p50 + (p - 50) * 0.025 * (p90 - p50))
            ::DECIMAL(24, 5) AS extrapolated
    FROM demand_forecast, (VALUES (40), (75), (95)) wanted (p)
)
SELECT * EXCLUDE (extrapolated), if(percentile BETWEEN 10 AND 90, extrapolated, NULL) AS interpolated,
    extrapolated
FROM points
