WITH billed AS (
    SELECT shipment_id, count(*) FILTER (cost_type = 'freight') AS freights, sum(cost_amount) AS amount,
        bool_or(cost_type = 'expedite') AS expedited
    FROM (SELECT DISTINCT * FROM transport_cost) WHERE shipment_id IS NOT NULL GROUP BY 1
), shipped AS (
    SELECT shipment_id, count(*) FILTER (delivery_status = 'delayed') AS delays
    FROM shipment_item GROUP BY 1
)
SELECT shipment_id, coalesce(freights, 0) AS freight_lines, coalesce(amount, 0) AS billed_amount,
    CASE WHEN delays IS NULL THEN 'unknown_shipment' WHEN freight_lines = 0 THEN 'unbilled'
        WHEN freight_lines > 1 THEN 'billed_twice'
        WHEN expedited AND delays = 0 THEN 'expedite_without_delay' ELSE 'ok' END AS finding
FROM billed FULL JOIN shipped USING (shipment_id)
