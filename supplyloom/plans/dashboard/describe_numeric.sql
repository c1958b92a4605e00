WITH numbers AS (
    SELECT COLUMNS([
        'line_number', 'quantity', 'unit_price_ex_tax', 'line_subtotal_incl_tax', 'line_subtotal_ex_tax',
        'line_tax_amount', 'line_tax_rate', 'line_shipping_fee_incl_tax', 'line_discount_incl_tax',
        'line_total_incl_tax', 'reference_price_ex_tax', 'shipped_quantity', 'received_quantity',
        'order_total_incl_tax'])::DOUBLE
    FROM po_item RIGHT JOIN (SELECT 1) ON true
)
SELECT column_name, count(cell) AS value_count, avg(cell) AS mean, stddev_samp(cell) AS std,
    min(cell) AS minimum, quantile_cont(cell, 0.25) AS q1, quantile_cont(cell, 0.5) AS median,
    quantile_cont(cell, 0.75) AS q3, max(cell) AS maximum
FROM numbers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*))) GROUP BY 1
