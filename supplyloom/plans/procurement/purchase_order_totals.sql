SELECT purchase_order_id, count(*) AS line_count,
    coalesce(sum(line_subtotal_ex_tax), 0) AS subtotal_ex_tax,
    ((coalesce(sum(line_shipping_fee_incl_tax), 0) * 100)::HUGEINT // 110)::DECIMAL(38, 2)
        AS shipping_fee_ex_tax,
    coalesce(sum(line_tax_amount), 0) AS tax_amount,
    coalesce(sum(line_discount_incl_tax), 0) AS discount_incl_tax,
    coalesce(sum(line_total_incl_tax), 0) AS total_incl_tax,
    max(order_total_incl_tax) - total_incl_tax AS difference,
    (difference = 0) IS TRUE AS consistent
FROM (SELECT DISTINCT * FROM po_item) GROUP BY 1
