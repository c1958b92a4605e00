-- In whole hundredths of a yen and ten-thousandths of the rate; 1.03 cubed is 1.092727.
WITH bases AS (
    SELECT product_id, customer_id, (max(list_price_ex_tax) * 100)::HUGEINT AS base,
        coalesce(min(discount_rate), 0)::DECIMAL(9, 4) AS rate
    FROM price_condition WHERE customer_id <> 'DEFAULT' GROUP BY 1, 2 HAVING base IS NOT NULL
), versions (valid_from, valid_to, percent) AS (
    VALUES (DATE '2022-01-01', DATE '2023-12-31', 100), (DATE '2024-01-01', DATE '2025-12-31', 106)
)
SELECT product_id, customer_id, valid_from, valid_to,
    'PC-' || upper(left(md5(product_id || '-' || customer_id || '-' || valid_from::VARCHAR), 8))
        AS price_condition_id,
    (base * percent * 100 // 1092727)::DECIMAL(18, 2) AS list_price_ex_tax,
    (base * percent * ((1 - rate) * 10000)::HUGEINT // 109272700)::DECIMAL(18, 2)
        AS selling_price_ex_tax,
    rate AS discount_rate
FROM bases, versions
