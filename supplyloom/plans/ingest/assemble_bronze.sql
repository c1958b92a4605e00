WITH shipments AS (
    FROM (SELECT * EXCLUDE (shipment_timestamp, location_id, customer_id) FROM shipment_item)
    LEFT JOIN (SELECT DISTINCT * FROM shipment_header) USING (shipment_id)
), purchases AS (
    FROM (
        SELECT * EXCLUDE (order_date, expected_delivery_date, supplier_id, supplier_name, location_id,
            currency, order_status, order_total_incl_tax, payment_date) FROM po_item
    ) LEFT JOIN (SELECT DISTINCT * FROM po_header) USING (purchase_order_id)
), traders AS (
    FROM partner_master WHERE partner_type IS DISTINCT FROM 'location'
), partners AS (
    FROM traders UNION ALL BY NAME
    SELECT *, location_id AS partner_id, location_name AS partner_name, location_type AS partner_category,
        'location' AS partner_type
    FROM location_master WHERE location_id NOT IN (SELECT partner_id FROM traders)
), stock AS (
    SELECT * EXCLUDE (last_updated_timestamp) FROM inventory_record WHERE record_type = 'month_end'
    UNION ALL BY NAME
    SELECT * EXCLUDE (year_month, snapshot_date) FROM inventory_record WHERE record_type = 'current'
), cells AS (
    SELECT 'shipment_item' AS table_name, * FROM (UNPIVOT shipments ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'po_item', * FROM (UNPIVOT purchases ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'partner_master', * FROM (UNPIVOT partners ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'inventory_record', * FROM (UNPIVOT stock ON COLUMNS(*)::VARCHAR)
), declared AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('shipment_item', 'po_item', 'partner_master', 'inventory_record')
)
-- Every table has a column that is never null, which tells its number of rows.
SELECT d.table_name, column_name, max(count(value)) OVER (PARTITION BY d.table_name) AS row_count,
    row_count - count(value) AS null_count, count(DISTINCT value) AS distinct_count,
    coalesce(sum(CASE WHEN data_type = 'VARCHAR' THEN length(value)
        WHEN data_type IN ('DATE', 'TIMESTAMP') THEN value::DATE - DATE '1970-01-01'
        ELSE value::DECIMAL(38, 4) END), 0) AS control_total
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.name = d.column_name
GROUP BY 1, 2
