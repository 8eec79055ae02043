-- The series ids are left out: they are unique, but not fixed.
-- uses: valid
WITH series AS (
    SELECT
        controller, site, namespace_index, route_name,
        arg_max(browse_name, ts) AS browse_name, arg_max(code, ts) AS code
    FROM readings
    GROUP BY ALL
), facts AS (
    SELECT
        controller, site, namespace_index, route_name,
        make_timestamp(epoch_us(ts) // 3_600_000_000 * 3_600_000_000) AS hour_start,
        count(*) AS n_readings, count(good) AS n_valid, sum(good)::DECIMAL(25, 6) AS value_sum,
        min(good) AS min_value, max(good) AS max_value
    FROM readings LEFT JOIN (SELECT id, value AS good FROM valid) USING (id)
    GROUP BY ALL
)
SELECT * FROM series JOIN facts USING (controller, site, namespace_index, route_name)
