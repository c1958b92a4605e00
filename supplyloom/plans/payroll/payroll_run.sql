WITH slips AS (
    SELECT p.*, trunc(4000 * coalesce(order_count, 0) + 500 * greatest(coalesce(units, 0) - 50, 0))
            AS earned,
        if(department = 'manufacturing', least(greatest(earned, 20000), 150000)::DECIMAL(18, 2),
            coalesce(overtime_pay, 0)) AS overtime,
        coalesce(base_salary, 0)::DECIMAL(30, 2) + overtime AS assessed
    FROM (SELECT DISTINCT * FROM payroll) p LEFT JOIN $location_month_volume
        ON location_id = string_split(employee_id, '-')[2] AND year_month = payment_period
)
SELECT payroll_id, employee_id, payment_period, overtime AS overtime_pay,
    (assessed + coalesce(allowances, 0))::DECIMAL(38, 2) AS gross_pay, withheld AS deductions,
    gross_pay - withheld AS net_salary
FROM (
    SELECT *, (trunc(assessed * 0.05) + trunc(assessed * 0.09) + trunc(assessed * 0.006)
        + 2 * trunc(assessed * 0.06))::DECIMAL(38, 2) AS withheld
    FROM slips
)
