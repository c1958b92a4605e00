WITH renamed AS (
    SELECT bom_id, string_split(bom_id, '-') AS p,
        if(len(p) = 5, concat_ws('-', p[1], p[2], p[3], p[5]), bom_id) AS new_bom_id
    FROM bom_master
)
SELECT bom_id, new_bom_id, bom_id <> new_bom_id AS changed,
    count(*) OVER (PARTITION BY new_bom_id) AS shared_by
FROM renamed
