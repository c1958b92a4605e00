-- Figures for every column of every bronze table, from its cells as text.
WITH cells AS (
    SELECT 'order_header' AS table_name, * FROM (UNPIVOT order_header ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'order_item', * FROM (UNPIVOT order_item ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'item_master', * FROM (UNPIVOT item_master ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'partner_master', * FROM (UNPIVOT partner_master ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'price_condition', * FROM (UNPIVOT price_condition ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'bom_master', * FROM (UNPIVOT bom_master ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'shipment_item', * FROM (UNPIVOT shipment_item ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'transport_cost', * FROM (UNPIVOT transport_cost ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'inventory_record', * FROM (UNPIVOT inventory_record ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'po_item', * FROM (UNPIVOT po_item ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'payroll', * FROM (UNPIVOT payroll ON COLUMNS(*)::VARCHAR)
    UNION ALL SELECT 'demand_forecast', * FROM (UNPIVOT demand_forecast ON COLUMNS(*)::VARCHAR)
), declared AS (
    SELECT table_name, column_name, data_type FROM information_schema.columns
    WHERE table_name IN ('order_header', 'order_item', 'item_master', 'partner_master', 'price_condition',
        'bom_master', 'shipment_item', 'transport_cost', 'inventory_record', 'po_item', 'payroll',
        'demand_forecast')
)
-- Every table has a column that is never null, which tells its number of rows.
SELECT d.table_name, column_name, data_type, count(value) AS filled,
    max(count(value)) OVER (PARTITION BY d.table_name) AS row_count,
    count(*) FILTER (value = '') AS empties, count(*) FILTER (trim(value, ' ') = '') AS blanks,
    min(value) AS lowest, max(value) AS highest, coalesce(sum(length(value)), 0)::BIGINT AS characters,
    coalesce(sum(if(data_type = 'INTEGER' OR data_type LIKE 'DECIMAL%', value, NULL)::DECIMAL(38, 4)), 0)
        AS summed
FROM declared d LEFT JOIN cells c ON c.table_name = d.table_name AND c.name = d.column_name
GROUP BY 1, 2, 3
