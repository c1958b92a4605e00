-- The allocation is divided as integers, first into hundredths of a yen and then the remainder.
WITH overheads AS (
    SELECT year_month, (sum(amount) * 100)::HUGEINT AS hundredths FROM $ledger_entries
    WHERE item IN ('indirect_materials', 'manufacturing_pay', 'other_pay') GROUP BY 1
), shares AS (
    SELECT *, coalesce(hundredths, 0) * (sales * 10000000)::HUGEINT AS dividend,
        nullif((sum(sales) OVER (PARTITION BY year_month) * 10000000)::HUGEINT, 0) AS divisor
    FROM $product_margins LEFT JOIN overheads USING (year_month)
), allocated AS (
    SELECT *, ((dividend // divisor) * 100000000 + (dividend % divisor) * 100000000 // divisor)
        ::DECIMAL(28, 0) * 0.0000000001 AS expenses
    FROM shares
)
SELECT year_month, product_id, product_name, round(sales, 2) AS revenue,
    round(margin, 2) AS gross_margin_amount, round(expenses, 2) AS operating_expenses,
    round(margin::DECIMAL(38, 10) - expenses, 2) AS ebitda
FROM allocated LEFT JOIN item_master USING (product_id) WHERE product_id <> ''
