SELECT purchase_order_id, count(*) AS line_count, coalesce(sum(line_total_incl_tax), 0) AS amount
FROM po_item WHERE material_type = 'indirect' GROUP BY 1
