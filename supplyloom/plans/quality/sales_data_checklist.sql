WITH rules (rule, units, faults) AS (
    SELECT relation, checked, orphans FROM $referential_integrity
    WHERE split_part(relation, '.', 1) IN ('order_header', 'order_item', 'price_condition')
    UNION ALL SELECT 'periods_run_forward', (SELECT count(*) FROM price_condition), count(*)
    FROM $inverted_price_periods
    UNION ALL SELECT 'periods_do_not_overlap', (SELECT count(*) FROM price_condition), count(*)
    FROM $overlapping_price_periods
    UNION ALL SELECT 'one_price_per_line', (SELECT count(*) FROM order_item), count(*)
    FROM $price_match_violations
    UNION ALL SELECT 'product_suits_market', (SELECT count(*) FROM order_item), count(*)
    FROM $region_mismatch
)
SELECT coalesce(rule, 'overall') AS check_name, sum(units)::BIGINT AS checked, sum(faults)::BIGINT AS failed,
    (checked - failed) / nullif(checked, 0) AS pass_rate, failed = 0 AS passed
FROM rules GROUP BY ROLLUP (rule)
