-- uses: judged
WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY browse_name) AS n_messages
    FROM judged
    WHERE topic = 'plant/scaled' AND absent_to_load = [] AND browse_name IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY browse_name)
)
SELECT
    browse_name, row_number() OVER (ORDER BY seq DESC) AS recency, n_messages, seq, controller, ts,
    sanitized AS value,
    (value_kind = 'null' OR isnan(value_number) OR lower(value_text) IN ('', 'nan', 'none')) IS TRUE
        AS is_invalid
FROM latest
