-- The raw messages that the transform stage accepts, scaled, under the topic 'rescaled'.
-- uses: decoded, rules
WITH ruled AS (
    SELECT
        decoded.*,
        CASE
            WHEN rule_type = 'Float' THEN number * factor
            WHEN rule_type = 'Int32' AND NOT isnan(number) THEN trunc(number) * factor
        END AS product
    FROM decoded LEFT JOIN rules USING (browse_name)
    WHERE topic = 'plant/raw' AND absent = []
        AND (rule_type IN ('Float', 'Int32') AND value_kind IN ('null', 'array', 'object'))
            IS NOT TRUE
        AND (rule_type = 'Int32' AND isinf(number)) IS NOT TRUE
)
SELECT * EXCLUDE (product) REPLACE (
    'rescaled' AS topic,
    true AS processed,
    if(product IS NULL, value_kind, 'number') AS value_kind,
    coalesce(product, value_number) AS value_number,
    if(product IS NULL, value_text, NULL) AS value_text,
    coalesce(product, number) AS number
)
FROM ruled
