-- Unrounded revenue and margin over direct materials, per month and product.
SELECT year_month, product_id, coalesce(sum(amount) FILTER (item = 'revenue'), 0) AS sales,
    sales - coalesce(sum(amount) FILTER (item = 'direct_materials'), 0) AS margin
FROM $ledger_entries
WHERE item IN ('revenue', 'direct_materials') AND year_month IS NOT NULL GROUP BY 1, 2
