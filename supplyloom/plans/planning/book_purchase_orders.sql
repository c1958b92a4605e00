WITH prices AS (
    SELECT material_id, first(unit_price_ex_tax ORDER BY order_date DESC, unit_price_ex_tax) AS price
    FROM po_item WHERE order_date IS NOT NULL AND unit_price_ex_tax IS NOT NULL GROUP BY 1
), pieces AS (
    SELECT string_split(purchase_order_id, '-')[-1] AS piece
    FROM (SELECT purchase_order_id FROM po_item UNION SELECT purchase_order_id FROM po_header)
), lines AS (
    SELECT *, trunc(quantity * price::DECIMAL(38, 2) * 0.1)::DECIMAL(18, 2) AS tax,
        quantity * price::DECIMAL(38, 2) + tax AS charged,
        (dense_rank() OVER (ORDER BY order_date, site_id, supplier_id) + (
            SELECT coalesce(max(piece::HUGEINT), 0) FROM pieces WHERE regexp_full_match(piece, '[0-9]+')
        ))::VARCHAR AS number
    FROM $component_needs JOIN prices USING (material_id)
    WHERE supplier_id IS NOT NULL AND quantity > 0
)
SELECT concat('PO-', year(order_date), '-', repeat('0', 6 - length(number)), number) AS purchase_order_id,
    row_number() OVER (PARTITION BY number ORDER BY product_id, material_id, quantity) AS line_number,
    order_date, site_id AS location_id, supplier_id, product_id, material_id,
    quantity::DECIMAL(18, 4) AS quantity, price AS unit_price_ex_tax, tax AS line_tax_amount,
    charged AS line_total_incl_tax, sum(charged) OVER (PARTITION BY number) AS order_total_incl_tax
FROM lines
