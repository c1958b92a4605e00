WITH parents AS $parent_keys, orphans AS (
    SELECT relation, parent, id, lower(trim(id, ' ')) AS spelling, count(*) AS child_rows
    FROM $child_keys c JOIN $declared_relations r USING (relation) ANTI JOIN parents USING (parent, id)
    WHERE id <> '' AND parent NOT IN ('order', 'shipment') GROUP BY 1, 2, 3
), candidates AS (
    SELECT o.*, coalesce((
        SELECT list(p.id) FROM parents p
        WHERE p.parent = o.parent AND lower(trim(p.id, ' ')) = spelling
    ), (
        SELECT list(p.id) FROM parents p
        WHERE p.parent = o.parent AND lower(trim(p.id, ' ')) = left(spelling, length(spelling) - 1)
    )) AS ids
    FROM orphans o
)
SELECT relation, id AS key, child_rows, if(len(ids) = 1, ids[1], NULL) AS likely_key FROM candidates
