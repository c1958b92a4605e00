-- Month-end stock rows at the default list price of their day, else at the highest dealer's.
WITH prices AS (SELECT * FROM $price_periods WHERE list_price_ex_tax IS NOT NULL)
SELECT year_month, product_id, coalesce(inventory_quantity, 0)::DECIMAL(38, 4) * coalesce((
        SELECT first(list_price_ex_tax ORDER BY valid_from, valid_to, price_condition_id, list_price_ex_tax)
        FROM prices p WHERE p.product_id = r.product_id AND p.customer_id = 'DEFAULT'
            AND r.snapshot_date BETWEEN p.valid_from AND p.valid_to
    ), (
        SELECT max(list_price_ex_tax) FROM prices p
        WHERE p.product_id = r.product_id AND r.snapshot_date BETWEEN p.valid_from AND p.valid_to
    ), 0) AS worth
FROM inventory_record r WHERE record_type = 'month_end' AND year_month IS NOT NULL
