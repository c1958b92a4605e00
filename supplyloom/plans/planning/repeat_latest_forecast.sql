WITH newest AS (
    SELECT * FROM demand_forecast
    QUALIFY row_number() OVER (
        PARTITION BY product_id, site_id ORDER BY forecast_week DESC, snapshot_date DESC) = 1
)
SELECT product_id, site_id, ahead::INTEGER AS weeks_ahead,
    newest.forecast_week + 7 * weeks_ahead AS forecast_week, newest.forecast_week AS source_week,
    p10, p50, p90
FROM newest, range(1, 13) horizon (ahead)
