WITH shipments AS (
    SELECT shipment_id, location_id, shipment_timestamp, delivery_status,
        last_day(shipment_timestamp + INTERVAL 1 MONTH) AS billing_date,
        CASE transportation_mode WHEN 'road' THEN 50000 WHEN 'sea' THEN 100000 WHEN 'air' THEN 200000 END
            + 20000 * coalesce(sum(quantity) OVER (PARTITION BY shipment_id), 0) AS freight
    FROM shipment_item
    QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY order_id, line_number) = 1
), charges AS (
    SELECT *, 'freight' AS cost_type, freight::DECIMAL(38, 2) AS cost_amount FROM shipments
    UNION ALL
    SELECT *, 'expedite', trunc(freight * 0.4)::DECIMAL(38, 2) FROM shipments
    WHERE delivery_status = 'delayed'
)
SELECT shipment_id, cost_type, printf('COST-%d-%03d', year(billing_date), row_number() OVER (
        PARTITION BY year(billing_date) ORDER BY shipment_timestamp, shipment_id, cost_type DESC
    )) AS cost_id, location_id, cost_amount, billing_date
FROM charges WHERE freight IS NOT NULL AND shipment_timestamp IS NOT NULL
