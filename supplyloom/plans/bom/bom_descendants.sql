-- Every parent with every item below it, by brute force.
WITH RECURSIVE links AS (SELECT * FROM $bom_links),
below (site_id, parent, item) AS (
    SELECT site_id, parent, component FROM links
    UNION
    SELECT b.site_id, b.parent, l.component
    FROM below b JOIN links l ON l.site_id = b.site_id AND l.parent = b.item
)
SELECT * FROM below
