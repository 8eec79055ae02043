-- uses: judged
SELECT
    file_name, seq::INT AS record_no, controller, site, namespace_index, route_name, ts,
    browse_name, code, value, data_type, is_run_status, tier
FROM judged ANTI JOIN readings USING (controller, site, namespace_index, route_name, ts)
WHERE topic = 'backup' AND reason IS NULL
    AND file_name NOT IN (
        SELECT file_name FROM judged WHERE topic = 'backup' AND absent_to_load <> []
    )
QUALIFY row_number() OVER (
    PARTITION BY controller, site, namespace_index, route_name, ts ORDER BY file_name, seq
) = 1
