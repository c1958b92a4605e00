WITH totals AS (
    SELECT sum(amount) FILTER (item = 'revenue') AS revenue,
        sum(amount) FILTER (item = 'transport') AS transport,
        sum(amount) FILTER (item IN ('direct_materials', 'manufacturing_pay', 'transport')) AS cogs,
        sum(amount) FILTER (item IN ('direct_materials', 'indirect_materials')) AS procurement,
        (SELECT sum(cost_amount) FROM transport_cost WHERE cost_type = 'expedite') AS expedite
    FROM $ledger_entries
)
SELECT transport / nullif(revenue, 0) AS transport_to_revenue,
    transport / nullif(cogs, 0) AS transport_to_cogs,
    transport / nullif(procurement, 0) AS transport_to_procurement,
    expedite / nullif(transport, 0) AS expedite_to_transport,
    expedite / nullif(revenue, 0) AS expedite_to_revenue
FROM (SELECT coalesce(COLUMNS(*), 0)::VARCHAR::DOUBLE FROM totals)
