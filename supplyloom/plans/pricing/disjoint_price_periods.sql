WITH periods AS (
    SELECT *, row_number() OVER (
        PARTITION BY product_id, customer_id
        ORDER BY valid_from, valid_to, price_condition_id, selling_price_ex_tax) AS place
    FROM $price_periods WHERE selling_price_ex_tax IS NOT NULL
), kept AS (
    SELECT p.*, greatest(p.valid_from, (
        SELECT max(e.valid_to) + 1 FROM periods e
        WHERE e.product_id = p.product_id AND e.customer_id = p.customer_id AND e.place < p.place
    )) AS first_day
    FROM periods p
)
SELECT product_id, customer_id, first_day AS valid_from, valid_to, price_condition_id,
    selling_price_ex_tax
FROM kept WHERE first_day <= valid_to
