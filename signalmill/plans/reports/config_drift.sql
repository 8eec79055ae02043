-- uses: settings
WITH newest AS (
    SELECT * FROM readings
    QUALIFY row_number() OVER (
        PARTITION BY controller, namespace_index, route_name ORDER BY ts DESC, id DESC
    ) = 1
), compared AS (
    SELECT
        controller, namespace_index, route_name,
        unnest(['site', 'browse_name', 'is_run_status', 'tier']) AS finding,
        unnest([s.site, s.browse_name, s.is_run_status::VARCHAR, s.tier]) AS configured,
        unnest([n.site, n.browse_name, n.is_run_status::VARCHAR, n.tier]) AS stored
    FROM settings s JOIN newest n USING (controller, namespace_index, route_name)
)
SELECT * FROM compared WHERE configured <> stored
UNION ALL
SELECT controller, namespace_index, route_name, 'never_stored', NULL, NULL
FROM settings ANTI JOIN newest USING (controller, namespace_index, route_name)
UNION ALL
SELECT controller, namespace_index, route_name, 'not_configured', NULL, NULL
FROM newest ANTI JOIN settings USING (controller, namespace_index, route_name)
