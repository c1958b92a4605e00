-- Every order line with its header and the first of all conditions valid for it.
WITH lines AS (
    SELECT i.*, h.order_timestamp, h.location_id, h.customer_id, h.order_id IS NOT NULL AS has_header
    FROM order_item i LEFT JOIN (SELECT DISTINCT * FROM order_header) h ON h.order_id = i.order_id
), chosen AS (
    SELECT l.*, p.price_condition_id, p.selling_price_ex_tax,
        coalesce(p.customer_id, 'DEFAULT') = 'DEFAULT' AS is_default
    FROM (SELECT DISTINCT product_id, customer_id, pricing_date FROM lines) l
    JOIN price_condition p ON p.product_id = l.product_id
        AND l.pricing_date BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-12-31')
        AND coalesce(p.customer_id, 'DEFAULT') IN (l.customer_id, 'DEFAULT')
    WHERE p.selling_price_ex_tax IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.product_id, l.customer_id, l.pricing_date
        ORDER BY is_default, p.valid_from, coalesce(p.valid_to, DATE '9999-12-31'),
            p.price_condition_id, p.selling_price_ex_tax) = 1
)
SELECT l.*, c.price_condition_id, c.selling_price_ex_tax, c.is_default,
    strftime(l.order_timestamp, '%Y-%m') AS year_month,
    coalesce(l.quantity, 0)::DECIMAL(38, 4) * c.selling_price_ex_tax * 1.1 AS revenue
FROM lines l LEFT JOIN chosen c ON l.has_header AND c.product_id = l.product_id
    AND c.customer_id IS NOT DISTINCT FROM l.customer_id AND c.pricing_date = l.pricing_date
