SELECT product_id, (row_number() OVER (ORDER BY count(*) DESC, product_id))::INTEGER AS place,
    count(*) AS line_count, coalesce(sum(line_total_incl_tax), 0) AS amount
FROM po_item WHERE product_id <> '' GROUP BY product_id QUALIFY place <= 10
