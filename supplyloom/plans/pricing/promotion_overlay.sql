WITH periods AS (SELECT * FROM $price_periods),
bases AS MATERIALIZED (
    SELECT *, row_number() OVER () AS base FROM periods
    WHERE price_type = 'standard' AND list_price_ex_tax IS NOT NULL AND discount_rate IS NOT NULL
), campaigns AS (
    SELECT b.base, c.valid_from, c.valid_to
    FROM bases b JOIN periods c USING (product_id, customer_id) WHERE c.price_type = 'promotional'
), cuts AS (
    SELECT base, day, EXISTS (
        SELECT 1 FROM campaigns c WHERE c.base = d.base AND day BETWEEN c.valid_from AND c.valid_to
    ) AS during
    FROM (
        SELECT base, valid_from AS day FROM bases
        UNION SELECT base, valid_from FROM campaigns
        UNION SELECT base, valid_to + 1 FROM campaigns
    ) d JOIN bases b USING (base)
    WHERE day BETWEEN b.valid_from AND b.valid_to
), starts AS (
    SELECT * FROM cuts QUALIFY during IS DISTINCT FROM lag(during) OVER (PARTITION BY base ORDER BY day)
), runs AS (
    SELECT *, lead(day) OVER (PARTITION BY base ORDER BY day) - 1 AS last_day,
        (discount_rate * if(during, 2, 1))::DECIMAL(9, 4) AS rate
    FROM starts JOIN bases USING (base)
)
SELECT price_condition_id AS base_condition_id, product_id, customer_id, day AS valid_from,
    coalesce(last_day, valid_to) AS valid_to, if(during, 'promotional', 'standard') AS price_type,
    rate AS discount_rate,
    trunc(list_price_ex_tax::DECIMAL(28, 2) * (1 - rate))::DECIMAL(18, 2) AS selling_price_ex_tax
FROM runs
