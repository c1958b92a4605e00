-- Each month of each gold table, with its control total and all its rows as text.
WITH figures (table_name, year_month, control, line) AS (
    SELECT 'gross_margin_by_product', year_month, revenue, t::VARCHAR
    FROM $gross_margin_by_product t
    UNION ALL
    SELECT 'ev_share', year_month, ev_revenue, t::VARCHAR
    FROM $ev_share t
    UNION ALL
    SELECT 'ev_share_by_area', year_month, ev_revenue, t::VARCHAR
    FROM $ev_share_by_area t
    UNION ALL
    SELECT 'safety_share', year_month, safety_equipped_revenue, t::VARCHAR
    FROM $safety_share t
    UNION ALL
    SELECT 'safety_share_by_area', year_month, safety_equipped_revenue, t::VARCHAR
    FROM $safety_share_by_area t
    UNION ALL
    SELECT 'inventory_rotation', year_month, inventory_value, t::VARCHAR
    FROM $inventory_rotation t
    UNION ALL
    SELECT 'inventory_rotation_by_product', year_month, inventory_value, t::VARCHAR
    FROM $inventory_rotation_by_product t
    UNION ALL
    SELECT 'ebitda', year_month, ebitda, t::VARCHAR
    FROM $ebitda t
    UNION ALL
    SELECT 'ebitda_by_product', year_month, ebitda, t::VARCHAR
    FROM $ebitda_by_product t
    UNION ALL
    SELECT 'on_time_shipping', year_month, orders_shipped, t::VARCHAR
    FROM $on_time_shipping t
    UNION ALL
    SELECT 'on_time_receiving', year_month, receipts_count, t::VARCHAR
    FROM $on_time_receiving t
    UNION ALL
    SELECT 'emergency_transport_share', year_month, emergency_transportation_cost_total, t::VARCHAR
    FROM $emergency_transport_share t
)
SELECT table_name, year_month, coalesce(sum(control), 0) AS control_total,
    list(line ORDER BY line) AS content
FROM figures GROUP BY 1, 2
