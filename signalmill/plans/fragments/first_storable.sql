-- Per topic and reading key, the storable message with the lowest seq.
-- uses: judged
SELECT * FROM judged
WHERE reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY topic, controller, site, namespace_index, route_name, ts ORDER BY seq
) = 1
