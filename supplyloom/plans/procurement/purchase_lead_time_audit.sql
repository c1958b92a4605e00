WITH plans AS (
    SELECT partner_category, max(expected_delivery_date - order_date) AS planned,
        CASE partner_category WHEN 'tier1_supplier' THEN 7 WHEN 'tier2_supplier' THEN 14 END AS agreed_days
    FROM po_item LEFT JOIN partner_master ON partner_id = supplier_id
    WHERE order_date IS NOT NULL AND expected_delivery_date IS NOT NULL
    GROUP BY purchase_order_id, supplier_id, partner_category
)
SELECT partner_category, agreed_days, count(*) AS purchase_orders,
    count(*) FILTER (planned = agreed_days) AS as_agreed,
    count(*) FILTER (planned < agreed_days) AS shorter, count(*) FILTER (planned > agreed_days) AS longer,
    sum(planned) / count(*) AS mean_planned_days
FROM plans GROUP BY 1, 2
