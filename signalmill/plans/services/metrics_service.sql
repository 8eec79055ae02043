-- uses: decoded
SELECT
    seq,
    ts,
    if(namespace_type <> 'VARCHAR' AND isfinite(namespace_number), namespace_number, NULL)
        AS namespace_index,
    if(value_kind = 'number' AND isfinite(value_number), value_number, NULL) AS value,
    route_name, browse_name, data_type
FROM decoded
WHERE topic = 'plant/scaled' AND ts IS NOT NULL
