WITH lines AS (
    SELECT location_id, material_type, coalesce(line_total_incl_tax, 0) AS amount,
        strftime(order_date, '%Y-%m') AS ordered,
        strftime(if(received_date < order_date, order_date, received_date), '%Y-%m') AS received,
        strftime(if(payment_date < order_date, order_date, payment_date), '%Y-%m') AS paid
    FROM (SELECT DISTINCT * FROM po_item)
    WHERE order_date IS NOT NULL AND order_status IS DISTINCT FROM 'cancelled'
), months AS (
    SELECT DISTINCT location_id, unnest([ordered, received, paid]) AS year_month FROM lines
)
SELECT m.location_id, year_month, sum(if(ordered = year_month, amount, 0)) AS spend,
    sum(if(ordered = year_month AND material_type = 'direct', amount, 0)) AS direct_spend,
    sum(if(ordered = year_month AND material_type = 'indirect', amount, 0)) AS indirect_spend,
    sum(if(received = year_month, amount, 0)) AS received_amount,
    sum(if(paid = year_month, amount, 0)) AS paid_amount,
    sum(if(ordered <= year_month AND coalesce(received > year_month, true), amount, 0)) AS on_order,
    sum(if(received <= year_month AND coalesce(paid > year_month, true), amount, 0)) AS payable
FROM months m JOIN lines l ON l.location_id IS NOT DISTINCT FROM m.location_id
WHERE year_month IS NOT NULL GROUP BY 1, 2
