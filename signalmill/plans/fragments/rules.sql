-- The rule in force for each browse name.
SELECT
    browse_name,
    rule_order,
    coalesce(data_type, 'Float') AS rule_type,
    coalesce(factor, 1) AS factor
FROM transform_rules
WHERE browse_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY browse_name ORDER BY rule_order) = 1
