WITH RECURSIVE links AS (SELECT * FROM $bom_links), below AS (SELECT * FROM $bom_descendants),
items AS (SELECT site_id, parent AS item FROM links UNION SELECT site_id, component FROM links),
loops AS (SELECT site_id, item, true AS on_loop FROM below WHERE parent = item),
spoilt AS (
    SELECT b.site_id, b.item FROM below b JOIN loops o ON o.site_id = b.site_id AND o.item = b.parent
), sound_links AS (
    SELECT * FROM links l ANTI JOIN spoilt s ON s.site_id = l.site_id AND s.item = l.component
), depths (site_id, item, depth) AS (
    SELECT site_id, item, 0 FROM items ANTI JOIN spoilt USING (site_id, item)
    UNION
    SELECT d.site_id, l.component, d.depth + 1
    FROM depths d JOIN sound_links l ON l.site_id = d.site_id AND l.parent = d.item
)
SELECT site_id, item AS item_id, max(depth) AS low_level_code, count(loops.on_loop) > 0 AS on_loop
FROM items LEFT JOIN depths USING (site_id, item) LEFT JOIN loops USING (site_id, item) GROUP BY 1, 2
