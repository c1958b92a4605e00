WITH lines AS (
    SELECT po_item.*, (CASE item_group WHEN 'premium' THEN 1.5 WHEN 'suv' THEN 1.2
        WHEN 'compact' THEN 0.8 ELSE 1 END)::DECIMAL(9, 4) AS factor
    FROM po_item LEFT JOIN item_master ON item_master.product_id = nullif(po_item.product_id, '')
)
SELECT purchase_order_id, line_number, factor, trunc(trunc(COLUMNS([
        'unit_price_ex_tax', 'line_subtotal_incl_tax', 'line_subtotal_ex_tax', 'line_tax_amount',
        'line_shipping_fee_incl_tax', 'line_discount_incl_tax', 'line_total_incl_tax',
        'reference_price_ex_tax'])::DECIMAL(30, 2) * 3) * factor)::DECIMAL(18, 2)
FROM lines
