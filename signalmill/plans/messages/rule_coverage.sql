-- uses: decoded, rules
WITH traffic AS (
    SELECT rule_order, count(*) AS n_messages, count(DISTINCT controller) AS n_controllers
    FROM decoded JOIN rules USING (browse_name)
    WHERE topic = 'plant/raw' AND absent = []
    GROUP BY ALL
)
SELECT
    rule_order,
    browse_name,
    CASE
        WHEN browse_name IS NOT NULL AND rule_order NOT IN (SELECT rule_order FROM rules)
            THEN 'shadowed'
        WHEN traffic.n_messages IS NULL THEN 'unused'
        WHEN data_type NOT IN ('Float', 'Int32') THEN 'pass_through'
        ELSE 'active'
    END AS state,
    coalesce(traffic.n_messages, 0) AS n_messages,
    coalesce(traffic.n_controllers, 0) AS n_controllers
FROM transform_rules LEFT JOIN traffic USING (rule_order)
