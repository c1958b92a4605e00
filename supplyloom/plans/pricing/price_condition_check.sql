SELECT coalesce(customer_id, 'DEFAULT') AS customer_id, count(*) AS conditions,
    count(*) FILTER (valid_from > valid_to) AS inverted,
    count(*) FILTER (price_type = 'promotional') AS promotional,
    promotional / conditions AS promotional_share
FROM price_condition GROUP BY 1
