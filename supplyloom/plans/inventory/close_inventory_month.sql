SELECT product_id, location_id, year_month, inventory_status, inventory_quantity, snapshot_date
FROM inventory_record WHERE record_type = 'month_end' AND year_month IS DISTINCT FROM '2025-12'
UNION ALL
SELECT product_id, location_id, '2025-12', inventory_status, inventory_quantity, DATE '2025-12-31'
FROM inventory_record
WHERE record_type = 'current' AND last_updated_timestamp < TIMESTAMP '2026-01-01'
    AND inventory_quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, location_id
    ORDER BY last_updated_timestamp DESC, inventory_quantity DESC, inventory_status NULLS LAST) = 1
