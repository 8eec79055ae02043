-- uses: judged
SELECT
    seq,
    sanitized AS value,
    CASE
        WHEN isfinite(number) THEN 'ok'
        ELSE ['none', 'inf', '-inf', 'nan', 'empty_string', 'invalid_string', 'invalid_type']
            [(sanitized + 10_000)::INT]
    END AS quality,
    (value_kind = 'null' OR isnan(value_number) OR lower(value_text) IN ('', 'nan', 'none')) IS TRUE
        AS is_invalid
FROM judged
WHERE topic = 'plant/scaled' AND value_kind <> 'missing'
