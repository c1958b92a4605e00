-- Each row is taken as the list of its cells as text; the catalog tells their names and types.
WITH records (folder, cells) AS (
    SELECT 'ERP/order_header', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_header
    UNION ALL SELECT 'ERP/order_item', [UNPACK(COLUMNS(*)::VARCHAR)] FROM order_item
    UNION ALL SELECT 'ERP/item_master', [UNPACK(COLUMNS(*)::VARCHAR)] FROM item_master
    UNION ALL SELECT 'ERP/price_condition', [UNPACK(COLUMNS(*)::VARCHAR)] FROM price_condition
    UNION ALL SELECT 'ERP/bom_master', [UNPACK(COLUMNS(*)::VARCHAR)] FROM bom_master
    UNION ALL SELECT 'ERP/partner_master', [UNPACK(COLUMNS(*)::VARCHAR)] FROM partner_master
    UNION ALL SELECT 'ERP/location_master', [UNPACK(COLUMNS(*)::VARCHAR)] FROM location_master
    UNION ALL SELECT 'P2P/po_header', [UNPACK(COLUMNS(*)::VARCHAR)] FROM po_header
    UNION ALL SELECT 'P2P/po_item', [UNPACK(COLUMNS(*)::VARCHAR)] FROM po_item
    UNION ALL SELECT 'MES/shipment_header', [UNPACK(COLUMNS(*)::VARCHAR)] FROM shipment_header
    UNION ALL SELECT 'MES/shipment_item', [UNPACK(COLUMNS(*)::VARCHAR)] FROM shipment_item
    UNION ALL SELECT 'TMS/transport_cost', [UNPACK(COLUMNS(*)::VARCHAR)] FROM transport_cost
    UNION ALL SELECT 'HR/payroll', [UNPACK(COLUMNS(*)::VARCHAR)] FROM payroll
    UNION ALL SELECT 'WMS/current_inventory', [UNPACK(COLUMNS(*)::VARCHAR)] FROM inventory_record
        WHERE record_type = 'current'
    UNION ALL SELECT 'WMS/inventory_month', [UNPACK(COLUMNS(*)::VARCHAR)] FROM inventory_record
        WHERE record_type = 'month_end'
), extracts (folder, table_name, left_out) AS (
    VALUES
        ('ERP/order_header', 'order_header', []),
        ('ERP/order_item', 'order_item', []),
        ('ERP/item_master', 'item_master', []),
        ('ERP/price_condition', 'price_condition', []),
        ('ERP/bom_master', 'bom_master', []),
        ('ERP/partner_master', 'partner_master', []),
        ('ERP/location_master', 'location_master', []),
        ('P2P/po_header', 'po_header', []),
        ('P2P/po_item', 'po_item', ['order_date', 'expected_delivery_date', 'supplier_id',
            'supplier_name', 'location_id', 'currency', 'order_status', 'order_total_incl_tax',
            'payment_date']),
        ('MES/shipment_header', 'shipment_header', []),
        ('MES/shipment_item', 'shipment_item',
            ['shipment_timestamp', 'location_id', 'customer_id']),
        ('TMS/transport_cost', 'transport_cost', []),
        ('HR/payroll', 'payroll', []),
        ('WMS/current_inventory', 'inventory_record',
            ['record_type', 'year_month', 'snapshot_date']),
        ('WMS/inventory_month', 'inventory_record', ['record_type', 'last_updated_timestamp'])
), exported AS (
    SELECT folder, column_name, data_type, ordinal_position,
        row_number() OVER (PARTITION BY folder ORDER BY ordinal_position)::INTEGER AS column_position
    FROM extracts JOIN information_schema.columns USING (table_name)
    WHERE column_name NOT IN left_out
), fields AS (
    SELECT exported.*, cells IS NOT NULL AS present, nullif(cells[ordinal_position], '') AS field
    FROM exported LEFT JOIN records USING (folder)
)
SELECT folder, column_name, column_position, count(*) FILTER (present) AS row_count,
    row_count - count(field) AS empty_count,
    coalesce(sum(CASE WHEN data_type = 'VARCHAR' THEN length(field)
        WHEN data_type IN ('DATE', 'TIMESTAMP') THEN left(field, 10)::DATE - DATE '1970-01-01'
        ELSE field::DECIMAL(38, 4) END), 0) AS control_total
FROM fields GROUP BY 1, 2, 3
