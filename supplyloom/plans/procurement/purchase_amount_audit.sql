WITH lines AS (
    SELECT DISTINCT *, round(quantity::DECIMAL(38, 4) * unit_price_ex_tax, 2) AS subtotal,
        trunc(subtotal * line_tax_rate)::DECIMAL(38, 2) AS tax
    FROM po_item
    WHERE quantity IS NOT NULL AND unit_price_ex_tax IS NOT NULL AND line_tax_rate IS NOT NULL
)
SELECT purchase_order_id, line_number, column_name, stored_amount, computed_amount
FROM lines, LATERAL (VALUES
    ('line_subtotal_ex_tax', line_subtotal_ex_tax, subtotal),
    ('line_tax_amount', line_tax_amount, tax),
    ('line_subtotal_incl_tax', line_subtotal_incl_tax, subtotal + tax),
    ('line_total_incl_tax', line_total_incl_tax,
        subtotal + tax + coalesce(line_shipping_fee_incl_tax, 0) - coalesce(line_discount_incl_tax, 0))
) amounts (column_name, stored_amount, computed_amount)
WHERE stored_amount IS DISTINCT FROM computed_amount
