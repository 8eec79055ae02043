-- uses: valid
WITH steps AS (
    SELECT
        *,
        value - lag(value, 1, value) OVER (
            PARTITION BY controller, site, namespace_index, route_name ORDER BY ts
        ) AS rise
    FROM valid
    WHERE browse_name = 'energy'
)
SELECT
    controller, site, namespace_index, route_name,
    make_timestamp(epoch_us(ts))::DATE AS day,
    count(*) AS n_readings,
    count(*) FILTER (rise < 0) AS n_resets,
    sum(if(rise < 0, value, rise))::DECIMAL(25, 6) AS consumption,
    arg_max(value, ts) AS closing_value
FROM steps
GROUP BY ALL
