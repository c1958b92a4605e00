-- Ordered and shipped units of every order line and product.
SELECT l.*, (
    SELECT coalesce(sum(quantity), 0) FROM shipment_item s
    WHERE s.order_id = l.order_id AND s.line_number = l.line_number
        AND s.product_id IS NOT DISTINCT FROM l.product_id
) AS shipped
FROM (
    SELECT order_id, line_number, product_id, coalesce(sum(quantity), 0) AS ordered
    FROM order_item GROUP BY 1, 2, 3
) l
