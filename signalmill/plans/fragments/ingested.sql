-- uses: policy, rules
WITH scaled AS (
    SELECT
        *,
        controller || '_' || if(browse_name = '', 'UNK', upper(replace(browse_name[:6], 'ß', 'ss')))
            AS code,
        CASE rule_type
            WHEN 'Float' THEN value * factor
            WHEN 'Int32' THEN trunc(value) * factor
            ELSE value
        END AS number,
        CASE
            WHEN number IS NULL THEN -9999
            WHEN isnan(number) THEN -9996
            WHEN isinf(number) THEN if(number > 0, -9998, -9997)
            ELSE try_cast(printf('%.6f', number) AS DECIMAL(15, 6))
        END::DECIMAL(15, 6) AS stored
    FROM policy LEFT JOIN rules USING (browse_name)
    WHERE live AND reason IS NOT NULL
        AND (rule_type IN ('Float', 'Int32') AND value IS NULL) IS NOT TRUE
        AND (rule_type = 'Int32' AND isinf(value)) IS NOT TRUE
)
SELECT
    seq, controller, site, namespace_index, route_name, ts, browse_name, code, stored AS value,
    data_type, is_run_status, tier
FROM scaled
WHERE stored IS NOT NULL AND length(route_name) <= 255 AND length(code) <= 50
    AND greatest(length(site), length(browse_name)) <= 100 AND length(tier) <= 20
QUALIFY row_number() OVER (
    PARTITION BY controller, site, namespace_index, route_name, ts ORDER BY seq
) = 1
