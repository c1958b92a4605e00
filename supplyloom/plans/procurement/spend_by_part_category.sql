SELECT CASE left(material_id, 4)
        WHEN 'ENG-' THEN 'Engine Parts' WHEN 'TRN-' THEN 'Transmission Parts'
        WHEN 'ECU-' THEN 'Electronic Control Units' WHEN 'BAT-' THEN 'Battery Components'
        WHEN 'MTR-' THEN 'Motor Components' WHEN 'INV-' THEN 'Inverter Components'
        WHEN 'MAT-' THEN 'Raw Materials' WHEN 'CMP-' THEN 'Electronic Components'
        WHEN 'EXH-' THEN 'Exhaust Parts' WHEN 'MFL-' THEN 'Muffler Parts'
        WHEN 'ARM-' THEN 'Suspension Arms' WHEN 'INT-' THEN 'Interior Parts'
        WHEN 'SUS-' THEN 'Suspension Systems' ELSE 'Other Parts' END AS category,
    count(*) AS line_count, count(DISTINCT nullif(material_id, '')) AS materials,
    coalesce(sum(line_total_incl_tax), 0) AS amount
FROM po_item WHERE material_type = 'direct' GROUP BY 1
