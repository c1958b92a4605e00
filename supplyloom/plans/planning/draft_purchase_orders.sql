WITH prices AS (
    SELECT material_id,
        first(unit_price_ex_tax ORDER BY order_date DESC, unit_price_ex_tax)::DECIMAL(38, 2) AS price
    FROM po_item WHERE order_date IS NOT NULL AND unit_price_ex_tax IS NOT NULL GROUP BY 1
)
SELECT supplier_id, site_id, order_date, count(*) AS line_count, sum(quantity * price) AS subtotal_ex_tax,
    sum(trunc(quantity * price * 0.1))::DECIMAL(38, 2) AS tax_amount,
    subtotal_ex_tax + tax_amount AS total_incl_tax, order_date + 7 AS expected_delivery_date,
    order_date + 37 AS payment_date
FROM $component_needs JOIN prices USING (material_id)
WHERE supplier_id IS NOT NULL AND quantity > 0 GROUP BY 1, 2, 3
