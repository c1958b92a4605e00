WITH segments AS (
    SELECT payment_period AS x, place, series, coalesce(sum(cell), 0) AS amount
    FROM payroll, LATERAL (VALUES
        (1, 'base_salary', base_salary), (2, 'overtime_pay', overtime_pay), (3, 'allowances', allowances)
    ) cells (place, series, cell)
    WHERE payment_period IS NOT NULL GROUP BY 1, 2, 3
)
SELECT x, series, amount, sum(amount) OVER stack - amount AS stack_from, sum(amount) OVER stack AS stack_to
FROM segments WINDOW stack AS (PARTITION BY x ORDER BY place)
