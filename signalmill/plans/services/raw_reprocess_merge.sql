-- uses: first_storable
SELECT
    seq, controller, site, namespace_index, route_name, ts,
    coalesce(stored.code, merged.code) AS code,
    merged.value,
    stored.value AS old_value,
    CASE
        WHEN stored.id IS NULL THEN 'inserted'
        WHEN stored.value <> merged.value THEN 'updated'
        ELSE 'unchanged'
    END AS outcome
FROM first_storable merged
LEFT JOIN readings stored USING (controller, site, namespace_index, route_name, ts)
WHERE topic = 'rescaled'
