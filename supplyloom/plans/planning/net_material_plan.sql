WITH newest AS (
    SELECT product_id, site_id AS location_id, p50 FROM demand_forecast WHERE p50 IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, site_id ORDER BY forecast_week DESC, snapshot_date DESC) = 1
), builds AS (
    SELECT product_id, if(partner_category = 'manufacturing_plant', location_id, 'S000000') AS site_id,
        ceil(4 * p50::DECIMAL(30, 4) - coalesce(inventory_quantity, 0)) AS to_build
    FROM newest LEFT JOIN $stream_current_inventory USING (product_id, location_id)
    LEFT JOIN partner_master ON partner_id = location_id
)
SELECT site_id AS plant_id, component_product_id,
    sum(to_build * component_quantity_per)::DECIMAL(38, 4) AS required_quantity,
    count(DISTINCT product_id) AS products
FROM builds JOIN bom_master USING (product_id, site_id)
WHERE to_build > 0 AND component_product_id IS NOT NULL AND component_quantity_per IS NOT NULL
GROUP BY 1, 2
