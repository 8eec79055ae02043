-- uses: judged
SELECT
    seq,
    reason,
    CASE reason
        WHEN 'missing_key' THEN absent_to_load[1]
        WHEN 'unreadable' THEN unreadable
        WHEN 'too_long' THEN too_long
    END AS field_name,
    NULL::BIGINT AS kept_seq
FROM judged
WHERE topic = 'plant/scaled' AND reason IS NOT NULL
UNION ALL
SELECT seq, if(id IS NULL, 'duplicate', 'already_stored'), NULL, if(id IS NULL, lowest, NULL)
FROM (
    SELECT *, min(seq) OVER (
        PARTITION BY controller, site, namespace_index, route_name, ts
    ) AS lowest
    FROM judged
    WHERE topic = 'plant/scaled' AND reason IS NULL
)
LEFT JOIN readings USING (controller, site, namespace_index, route_name, ts)
WHERE id IS NOT NULL OR seq > lowest
