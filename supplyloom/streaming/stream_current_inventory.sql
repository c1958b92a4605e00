SELECT product_id, location_id, inventory_quantity, inventory_status, last_updated_timestamp
FROM inventory_record
WHERE record_type = 'current' AND last_updated_timestamp IS NOT NULL AND inventory_quantity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id, location_id
    ORDER BY last_updated_timestamp DESC, inventory_quantity DESC, inventory_status NULLS LAST) = 1
