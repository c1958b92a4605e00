WITH rates AS (
    SELECT *, list_price_ex_tax::DECIMAL(30, 2) - selling_price_ex_tax AS granted,
        granted::DOUBLE / nullif(list_price_ex_tax, 0)::DOUBLE AS computed_rate
    FROM price_condition
)
SELECT price_condition_id, product_id, customer_id, valid_from, discount_rate AS stated_rate,
    computed_rate,
    CASE WHEN computed_rate IS NULL OR discount_rate IS NULL THEN 'not_checkable'
        ELSE 'mismatch' END AS reason
FROM rates
WHERE computed_rate IS NULL OR discount_rate IS NULL
    OR abs(granted - discount_rate::DECIMAL(20, 4) * list_price_ex_tax) > abs(list_price_ex_tax) * 0.0001
