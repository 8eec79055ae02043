-- uses: valid
WITH placed AS (
    SELECT
        *,
        epoch_us(ts)::HUGEINT AS us,
        ((us - min(us) OVER ()) * 2000 // (max(us) OVER () - min(us) OVER () + 1))::INT AS pixel
    FROM valid
)
SELECT
    controller, site, namespace_index, route_name, pixel, count(*) AS n_readings,
    arg_min(value, ts) AS first_value, arg_max(value, ts) AS last_value,
    min(value) AS min_value, first(ts ORDER BY value, ts) AS min_ts,
    max(value) AS max_value, first(ts ORDER BY value DESC, ts) AS max_ts
FROM placed
GROUP BY ALL
