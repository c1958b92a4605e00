SELECT price_condition_id, product_id, customer_id, price_type, valid_from, valid_to,
    (valid_from - valid_to)::INTEGER AS days_inverted
FROM price_condition WHERE valid_to < valid_from
