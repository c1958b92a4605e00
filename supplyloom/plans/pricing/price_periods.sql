-- The conditions that are valid on any day, with default customer and open end spelt out.
SELECT * REPLACE (
    coalesce(customer_id, 'DEFAULT') AS customer_id, coalesce(valid_to, DATE '9999-12-31') AS valid_to)
FROM price_condition
WHERE valid_from <= coalesce(price_condition.valid_to, DATE '9999-12-31')
