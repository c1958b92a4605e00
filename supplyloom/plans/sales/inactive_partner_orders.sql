WITH parties AS (
    SELECT order_id, order_timestamp::DATE AS order_date, 'customer' AS role, customer_id AS partner_id
    FROM order_header
    UNION SELECT order_id, order_timestamp::DATE, 'location', location_id FROM order_header
)
SELECT parties.*,
    CASE WHEN order_date < valid_from THEN 'not_yet_valid' WHEN order_date > valid_to THEN 'no_longer_valid'
        WHEN is_active = 'inactive' THEN 'inactive' END AS reason
FROM parties JOIN partner_master USING (partner_id) WHERE reason IS NOT NULL
