-- uses: policy
SELECT
    seq, controller, site, namespace_index, route_name, browse_name, value, data_type,
    false AS processed, ts, is_run_status, tier
FROM policy
WHERE live AND reason IS NOT NULL
