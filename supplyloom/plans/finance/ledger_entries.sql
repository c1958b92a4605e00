-- Every amount of revenue and cost, with the item it belongs to.
SELECT 'revenue' AS item, year_month, product_id, revenue AS amount
FROM $order_lines_with_price WHERE revenue IS NOT NULL
UNION ALL
SELECT material_type || '_materials', strftime(order_date, '%Y-%m'), product_id,
    coalesce(line_total_incl_tax, 0)
FROM po_item WHERE material_type IN ('direct', 'indirect')
UNION ALL
SELECT if(department = 'manufacturing', 'manufacturing_pay', 'other_pay'), payment_period, NULL,
    coalesce(base_salary, 0) + coalesce(overtime_pay, 0) + coalesce(allowances, 0)
FROM payroll
UNION ALL
SELECT 'transport', strftime(billing_date, '%Y-%m'), NULL, coalesce(cost_amount, 0)
FROM transport_cost
