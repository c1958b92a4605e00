SELECT r.relation, count(c.relation) - count(nullif(c.id, '')) AS empty_keys,
    count(nullif(c.id, '')) AS checked, count(nullif(c.id, '')) FILTER (p.id IS NULL) AS orphans,
    count(DISTINCT nullif(c.id, '')) FILTER (p.id IS NULL) AS orphan_keys,
    (checked - orphans) / nullif(checked, 0) AS pass_rate, orphans = 0 AS passed
FROM $declared_relations r LEFT JOIN $child_keys c ON c.relation = r.relation
LEFT JOIN $parent_keys p ON p.parent = r.parent AND p.id = c.id GROUP BY 1
