WITH periods AS (
    SELECT price_condition_id, product_id, customer_id, valid_from, valid_to, row_number() OVER (
        PARTITION BY product_id, customer_id ORDER BY valid_from, valid_to, price_condition_id) AS place
    FROM $price_periods
)
SELECT p.price_condition_id, p.product_id, p.customer_id, p.valid_from, p.valid_to,
    max(least(e.valid_to, p.valid_to) - p.valid_from + 1)::INTEGER AS overlap_days
FROM periods p JOIN periods e ON e.product_id = p.product_id AND e.customer_id = p.customer_id
    AND e.place < p.place AND e.valid_to >= p.valid_from
GROUP BY p.price_condition_id, p.product_id, p.customer_id, p.valid_from, p.valid_to, p.place
