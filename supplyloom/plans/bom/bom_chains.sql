-- Every chain of rows from a parent that reaches no loop down to a bought component.
WITH RECURSIVE links AS (SELECT * FROM $bom_links), below AS (SELECT * FROM $bom_descendants),
looping AS (
    SELECT b.site_id, b.parent
    FROM below b JOIN below o ON o.site_id = b.site_id AND o.parent = b.item AND o.item = b.item
), chains (site_id, parent, item, quantity, depth) AS (
    SELECT site_id, parent, component, per_parent, 1 FROM links ANTI JOIN looping USING (site_id, parent)
    UNION ALL
    SELECT c.site_id, c.parent, l.component, c.quantity * l.per_parent, c.depth + 1
    FROM chains c JOIN links l ON l.site_id = c.site_id AND l.parent = c.item
)
SELECT * FROM chains c ANTI JOIN links l ON l.site_id = c.site_id AND l.parent = c.item
