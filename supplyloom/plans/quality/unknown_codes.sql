WITH code_lists (column_name, codes) AS (
    VALUES ('currency', ['JPY']),
        ('import_export_group', ['domestic', 'export', '国内市場向け', '海外市場向け']),
        ('partner_type', ['supplier', 'dealer', 'customer', 'logistics_provider', 'location']),
        ('is_active', ['active', 'inactive']),
        ('region', ['domestic', 'overseas']),
        ('price_type', ['standard', 'promotional', 'volume_discount', 'dealer_special']),
        ('is_critical', ['yes', 'no']),
        ('transportation_mode', ['road', 'sea', 'air']),
        ('delivery_status', ['pending', 'in_transit', 'delivered', 'delayed']),
        ('cost_type', ['freight', 'expedite', 'insurance', 'customs']),
        ('record_type', ['month_end', 'current']),
        ('inventory_status', ['available', 'reserved', 'damaged']),
        ('material_type', ['direct', 'indirect']),
        ('order_status', ['submitted', 'confirmed', 'received', 'cancelled']),
        ('shipping_status', ['pending', 'in_transit', 'delivered']),
        ('receiving_status', ['pending', 'received', 'rejected']),
        ('department', ['manufacturing', 'sales', 'R&D', 'administration']),
        ('employment_type', ['full_time', 'part_time', 'contract', 'temporary'])
), listed AS (
    SELECT column_name, unnest(codes) AS code FROM code_lists
), coded AS (
    SELECT 'item_master' AS table_name, import_export_group FROM item_master
    UNION ALL BY NAME
    SELECT 'partner_master' AS table_name, partner_type, currency, is_active, region FROM partner_master
    UNION ALL BY NAME SELECT 'price_condition' AS table_name, price_type, currency FROM price_condition
    UNION ALL BY NAME SELECT 'bom_master' AS table_name, is_critical FROM bom_master
    UNION ALL BY NAME
    SELECT 'shipment_item' AS table_name, transportation_mode, delivery_status FROM shipment_item
    UNION ALL BY NAME SELECT 'transport_cost' AS table_name, cost_type, currency FROM transport_cost
    UNION ALL BY NAME
    SELECT 'inventory_record' AS table_name, record_type, inventory_status FROM inventory_record
    UNION ALL BY NAME
    SELECT 'po_item' AS table_name, material_type, shipping_status, receiving_status, currency, order_status
    FROM po_item
    UNION ALL BY NAME SELECT 'payroll' AS table_name, department, currency, employment_type FROM payroll
), unknown AS (
    SELECT table_name, column_name, code, count(*) AS row_count
    FROM (UNPIVOT coded ON COLUMNS(* EXCLUDE (table_name)) INTO NAME column_name VALUE code)
    ANTI JOIN listed USING (column_name, code) GROUP BY 1, 2, 3
)
SELECT u.*, l.code AS likely_code FROM unknown u
LEFT JOIN listed l ON l.column_name = u.column_name AND lower(l.code) = lower(trim(u.code, ' '))
