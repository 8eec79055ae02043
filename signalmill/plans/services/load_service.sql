-- The ids are left out: they are unique and rise with seq, but are not fixed.
-- uses: first_storable
SELECT
    seq, controller, site, namespace_index, route_name, ts, browse_name, code, value, data_type,
    is_run_status, tier
FROM first_storable ANTI JOIN readings USING (controller, site, namespace_index, route_name, ts)
WHERE topic = 'plant/scaled'
