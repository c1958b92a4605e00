-- Each row is taken as the list of its cells as text.
WITH cells (table_name, texts, spelt_out, kept) AS (
    SELECT 'order_header', [order_id, order_timestamp::VARCHAR, location_id, customer_id], 0,
        row_number() OVER (PARTITION BY order_id) = 1 FROM order_header
    UNION ALL SELECT 'order_item', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM order_item
    UNION ALL SELECT 'item_master', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM item_master
    UNION ALL SELECT 'partner_master', [UNPACK(COLUMNS(*)::VARCHAR)], (valid_to IS NULL)::INTEGER, true
        FROM partner_master
    UNION ALL SELECT 'price_condition', [UNPACK(COLUMNS(*)::VARCHAR)], (valid_to IS NULL)::INTEGER, true
        FROM price_condition
    UNION ALL SELECT 'bom_master', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM bom_master
    UNION ALL SELECT 'shipment_item', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM shipment_item
    UNION ALL SELECT 'transport_cost', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM transport_cost
    UNION ALL SELECT 'inventory_record', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM inventory_record
    UNION ALL SELECT 'po_item', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM po_item
    UNION ALL SELECT 'payroll', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM payroll
    UNION ALL SELECT 'demand_forecast', [UNPACK(COLUMNS(*)::VARCHAR)], 0, true FROM demand_forecast
), cleaned AS (
    SELECT *, [nullif(trim(cell, ' '), '') FOR cell IN texts] AS trimmed FROM cells
)
SELECT table_name, count(kept) AS rows_read,
    count(*) FILTER (trimmed IS DISTINCT FROM texts OR spelt_out = 1
        OR table_name = 'item_master' AND trimmed[10] IN ('国内市場向け', '海外市場向け')) AS rows_changed,
    count(*) FILTER (kept) AS rows_written,
    coalesce(sum(len(trimmed) - list_count(trimmed) - spelt_out) FILTER (kept), 0)::BIGINT AS null_values
FROM (
    SELECT unnest(['order_header', 'order_item', 'item_master', 'partner_master', 'price_condition',
        'bom_master', 'shipment_item', 'transport_cost', 'inventory_record', 'po_item', 'payroll',
        'demand_forecast']) AS table_name
) LEFT JOIN cleaned USING (table_name) GROUP BY 1
