WITH marked AS (
    SELECT
        *,
        (site, browse_name, code, data_type, is_run_status, tier) AS attributes,
        attributes IS DISTINCT FROM lag(attributes) OVER (
            PARTITION BY controller, namespace_index, route_name ORDER BY ts, id
        ) AS starts
    FROM readings
), numbered AS (
    SELECT
        *,
        count(*) FILTER (starts) OVER (
            PARTITION BY controller, namespace_index, route_name ORDER BY ts, id
        ) AS version_no
    FROM marked
)
SELECT
    controller, namespace_index, route_name, version_no,
    site, browse_name, code, data_type, is_run_status, tier,
    min(ts) AS valid_from,
    lead(min(ts)) OVER (PARTITION BY controller, namespace_index, route_name ORDER BY version_no)
        AS valid_to,
    count(*) AS n_readings
FROM numbered
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10
