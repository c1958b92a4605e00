WITH bought AS (
    SELECT product_id, count(*) AS purchase_lines, coalesce(sum(line_total_incl_tax), 0) AS purchase_amount
    FROM po_item WHERE product_id <> '' GROUP BY 1
), costs AS (
    SELECT *, purchase_amount::DOUBLE / ordered_units::DOUBLE AS cost_per_unit
    FROM bought JOIN (SELECT product_id, sum(quantity) AS ordered_units FROM order_item GROUP BY 1)
        USING (product_id)
    WHERE ordered_units > 0
)
SELECT *, rank() OVER (ORDER BY cost_per_unit DESC) AS cost_rank FROM costs
