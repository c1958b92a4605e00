SELECT DISTINCT payroll_id, payment_period, base_salary, overtime_pay, allowances, deductions, net_salary,
    CASE WHEN base_salary IS NULL OR overtime_pay IS NULL OR allowances IS NULL
            OR deductions IS NULL OR net_salary IS NULL THEN 'incomplete'
        WHEN base_salary + overtime_pay + allowances <> net_salary + deductions THEN 'does_not_add_up'
        WHEN sign(deductions - 0.22 * (base_salary + overtime_pay))
            * sign(deductions - 0.27 * (base_salary + overtime_pay)) > 0 THEN 'unusual_deductions'
    END AS finding
FROM payroll WHERE finding IS NOT NULL
