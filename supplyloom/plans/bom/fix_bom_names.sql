WITH renamed AS (
    SELECT bom_id, bom_name AS old_name, coalesce((
        SELECT arg_min(left(v.product_id, 3) || substr(b.text, length(v.product_name) + 1), v.product_id)
        FROM item_master v
        WHERE v.item_group IN ('compact', 'minivan', 'suv', 'premium') AND v.product_name <> ''
            AND starts_with(b.text, v.product_name)
    ), b.text) AS new_name
    FROM (SELECT *, replace(bom_name, ' 組立工程', '') AS text FROM bom_master) b
)
SELECT bom_id, new_name AS bom_name, new_name IS DISTINCT FROM old_name AS changed FROM renamed
