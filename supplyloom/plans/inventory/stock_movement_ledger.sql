WITH counts AS (
    SELECT product_id, location_id, year_month,
        lag(year_month) OVER pair AS previous_month,
        coalesce(lag(sum(inventory_quantity)) OVER pair, 0) AS opening,
        coalesce(sum(inventory_quantity), 0) AS closing
    FROM (SELECT DISTINCT * FROM inventory_record)
    WHERE record_type = 'month_end' AND regexp_full_match(year_month, '\d{4}-(0[1-9]|1[0-2])')
    GROUP BY 1, 2, 3
    WINDOW pair AS (PARTITION BY product_id, location_id ORDER BY year_month)
), sent AS (
    SELECT DISTINCT *, strftime(actual_ship_timestamp, '%Y-%m') AS left_in FROM shipment_item
), moved AS (
    SELECT c.*, coalesce(sum(s.quantity), 0) AS shipped
    FROM counts c LEFT JOIN sent s ON s.product_id = c.product_id AND s.location_id = c.location_id
        AND (left_in = year_month OR left_in > previous_month AND left_in < year_month)
    GROUP BY ALL
)
SELECT product_id, location_id, year_month, previous_month, opening, shipped,
    greatest(closing - opening + shipped, 0) AS implied_receipts,
    greatest(opening - closing - shipped, 0) AS unexplained_loss,
    closing,
    greatest(closing - sum(implied_receipts) OVER (
        PARTITION BY product_id, location_id ORDER BY (year_month || '-01')::DATE
        RANGE INTERVAL 2 MONTHS PRECEDING), 0) AS aged_stock
FROM moved
