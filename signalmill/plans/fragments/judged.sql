-- All messages with their sanitized value, their code, and the reason if they cannot be stored.
-- uses: decoded, rescaled
SELECT
    *,
    CASE
        WHEN isnan(number) THEN -9996
        WHEN isinf(number) THEN if(number > 0, -9998, -9997)
        WHEN number IS NOT NULL THEN printf('%.6f', number)::DOUBLE
        WHEN value_kind = 'null' THEN -9999
        WHEN stripped = '' THEN -9995
        WHEN value_kind = 'string' THEN -9994
        ELSE -9993
    END AS sanitized,
    try_cast(printf('%.6f', sanitized) AS DECIMAL(15, 6)) AS value,
    controller || '_' || if(browse_name = '', 'UNK', upper(replace(browse_name[:6], 'ß', 'ss')))
        AS code,
    CASE
        WHEN browse_name IS NULL THEN 'browse_name'
        WHEN controller IS NULL THEN 'controller'
        WHEN data_type IS NULL THEN 'data_type'
        WHEN is_run_status IS NULL THEN 'is_run_status'
        WHEN namespace_index IS NULL THEN 'namespace_index'
        WHEN route_name IS NULL THEN 'route_name'
        WHEN site IS NULL THEN 'site'
        WHEN tier IS NULL THEN 'tier'
        WHEN ts IS NULL THEN 'ts'
    END AS unreadable,
    CASE
        WHEN length(browse_name) > 100 THEN 'browse_name'
        WHEN length(code) > 50 THEN 'code'
        WHEN length(controller) > 100 THEN 'controller'
        WHEN length(data_type) > 50 THEN 'data_type'
        WHEN length(route_name) > 255 THEN 'route_name'
        WHEN length(site) > 100 THEN 'site'
        WHEN length(tier) > 20 THEN 'tier'
    END AS too_long,
    CASE
        WHEN shape IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN absent_to_load <> [] THEN 'missing_key'
        WHEN unreadable IS NOT NULL THEN 'unreadable'
        WHEN too_long IS NOT NULL THEN 'too_long'
        WHEN abs(sanitized) >= 1e9 THEN 'out_of_range'
    END AS reason
FROM (SELECT * FROM decoded UNION ALL SELECT * FROM rescaled)
