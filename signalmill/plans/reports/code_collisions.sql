WITH series AS (
    SELECT
        code, controller, site, namespace_index, route_name,
        arg_max(browse_name, ts) AS browse_name, count(*) AS n_readings, min(ts) AS first_ts,
        max(ts) AS last_ts
    FROM readings
    GROUP BY ALL
)
SELECT
    code, controller, site, namespace_index, route_name, browse_name,
    count(*) OVER (PARTITION BY code) AS n_series, n_readings,
    n_readings / sum(n_readings) OVER (PARTITION BY code) AS share, first_ts, last_ts
FROM series
QUALIFY n_series > 1
