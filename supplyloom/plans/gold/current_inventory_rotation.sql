WITH prices AS (
    SELECT product_id, coalesce(
        first(list_price_ex_tax ORDER BY valid_from, valid_to, price_condition_id, list_price_ex_tax)
            FILTER (customer_id = 'DEFAULT'),
        max(list_price_ex_tax)) AS price
    FROM $price_periods
    WHERE list_price_ex_tax IS NOT NULL AND DATE '2025-12-31' BETWEEN valid_from AND valid_to
    GROUP BY 1
), stock AS (
    SELECT year_month, product_id, sum(inventory_quantity::DECIMAL(38, 4) * coalesce(price, 0)) AS worth
    FROM $close_inventory_month LEFT JOIN prices USING (product_id)
    WHERE year_month = '2025-12' GROUP BY 1, 2
), bought AS (
    SELECT product_id, sum(line_total_incl_tax) AS cogs FROM po_item
    WHERE material_type = 'direct' AND strftime(order_date, '%Y-%m') = '2025-12' GROUP BY 1
)
SELECT year_month, product_id, product_name, coalesce(cogs, 0) AS monthly_cogs,
    round(worth, 2) AS inventory_value,
    round((30 * worth)::DOUBLE / nullif(cogs, 0)::DOUBLE, 6) AS inventory_rotation_period
FROM stock LEFT JOIN bought USING (product_id) LEFT JOIN item_master USING (product_id)
