-- uses: decoded
SELECT
    seq,
    topic,
    CASE
        WHEN shape IS NULL THEN 'undecodable'
        WHEN shape <> 'OBJECT' THEN 'not_object'
        WHEN lacking <> [] THEN 'missing_keys'
        ELSE 'ok'
    END AS verdict,
    if(verdict = 'missing_keys', array_to_string(lacking, ','), NULL) AS missing
FROM (SELECT *, if(topic = 'plant/raw', absent, absent_to_load) AS lacking FROM decoded)
WHERE topic IN ('plant/raw', 'plant/scaled')
