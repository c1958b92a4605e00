SELECT department, count(*) AS slips, count(DISTINCT employee_id) AS employees,
    sum(coalesce(base_salary, 0) + coalesce(overtime_pay, 0) + coalesce(allowances, 0)) AS gross_total,
    coalesce(sum(net_salary), 0) AS net_total, net_total::DOUBLE / slips AS net_mean
FROM payroll GROUP BY 1
