-- uses: valid
WITH any_value AS (
    SELECT
        controller, site, namespace_index, route_name,
        arg_max(code, ts) AS code, max(ts) AS ts, arg_max(value, ts) AS value,
        count(*) AS n_readings
    FROM readings
    GROUP BY ALL
), valid_value AS (
    SELECT
        controller, site, namespace_index, route_name,
        max(ts) AS last_valid_ts, arg_max(value, ts) AS last_valid_value
    FROM valid
    GROUP BY ALL
)
SELECT
    controller, site, namespace_index, route_name, code, ts, value,
    ts IS DISTINCT FROM last_valid_ts AS is_sentinel, last_valid_ts, last_valid_value, n_readings
FROM any_value LEFT JOIN valid_value USING (controller, site, namespace_index, route_name)
