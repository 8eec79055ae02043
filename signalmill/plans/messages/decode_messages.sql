-- uses: decoded
SELECT
    seq, topic, controller, site, namespace_index, route_name, browse_name, value_kind,
    value_number, value_text, data_type, processed, ts, is_run_status, tier
FROM decoded
WHERE topic IN ('plant/raw', 'plant/scaled') AND shape = 'OBJECT'
