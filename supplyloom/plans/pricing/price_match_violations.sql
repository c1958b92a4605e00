WITH lines AS (
    SELECT i.*, h.customer_id, h.order_id IS NOT NULL AS has_header
    FROM order_item i LEFT JOIN (SELECT DISTINCT * FROM order_header) h ON h.order_id = i.order_id
), counted AS (
    SELECT l.*, (
        SELECT coalesce(
            nullif(count(*) FILTER (p.customer_id = l.customer_id), 0),
            count(*) FILTER (p.customer_id = 'DEFAULT'))
        FROM $price_periods p
        WHERE l.has_header AND p.product_id = l.product_id AND p.selling_price_ex_tax IS NOT NULL
            AND l.pricing_date BETWEEN p.valid_from AND p.valid_to
    ) AS candidates
    FROM lines l
)
SELECT order_id, line_number, product_id, pricing_date, candidates,
    CASE WHEN NOT has_header THEN 'no_header' WHEN candidates = 0 THEN 'no_price'
        ELSE 'several_prices' END AS reason
FROM counted WHERE candidates <> 1
