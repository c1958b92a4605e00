WITH bands (prefix, lowest, highest) AS (
    VALUES ('ENG-', 300000, 700000), ('TRN-', 80000, 200000), ('ECU-', 30000, 80000),
        ('BAT-', 30000, 80000), ('MTR-', 100000, 250000), ('INV-', 50000, 120000),
        ('MAT-', 500, 2000), ('CMP-', 50, 200), ('ARM-', 20000, 40000), ('INT-', 20000, 100000),
        ('INT-SEAT-', 20000, 80000), ('', 20000, 50000)
)
SELECT purchase_order_id, line_number, material_id, unit_price_ex_tax,
    arg_max(lowest, length(prefix))::DECIMAL(18, 2) AS band_min,
    arg_max(highest, length(prefix))::DECIMAL(18, 2) AS band_max
FROM po_item JOIN bands ON starts_with(material_id, prefix)
WHERE material_type = 'direct' AND material_id <> ''
GROUP BY 1, 2, 3, 4 HAVING unit_price_ex_tax NOT BETWEEN band_min AND band_max
