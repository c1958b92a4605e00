WITH RECURSIVE ordered AS (SELECT * FROM $monthly_demand),
history (product_id, location_id, snapshot_date, demand, closing_stock) AS (
    SELECT DISTINCT product_id, location_id, DATE '2021-12-31', NULL::DECIMAL(38, 4), NULL::DECIMAL(38, 4)
    FROM ordered
    UNION ALL
    SELECT h.product_id, h.location_id, last_day(h.snapshot_date + 1), coalesce(o.demand, 0),
        CASE WHEN o.demand > 0 THEN greatest(coalesce(h.closing_stock, o.demand) - o.demand, o.demand)
            ELSE greatest(coalesce(h.closing_stock, 15) - coalesce(o.demand, 0) - 2, 0) END
    FROM history h LEFT JOIN ordered o ON o.product_id = h.product_id AND o.location_id = h.location_id
        AND o.year_month = strftime(h.snapshot_date + 1, '%Y-%m')
    WHERE h.snapshot_date < DATE '2025-11-30'
)
SELECT product_id, location_id, strftime(snapshot_date, '%Y-%m') AS year_month, demand, closing_stock,
    snapshot_date
FROM history WHERE demand IS NOT NULL
