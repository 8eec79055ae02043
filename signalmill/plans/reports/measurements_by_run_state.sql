-- uses: valid
WITH reports AS (
    SELECT controller, ts, epoch_us(ts) AS reported_us, arg_max(value, id) AS state
    FROM valid
    WHERE browse_name = 'run'
    GROUP BY ALL
)
SELECT
    controller, site, namespace_index, route_name,
    CASE
        WHEN (epoch_us(valid.ts) - reported_us <= 120_000_000) IS NOT TRUE THEN 'unknown'
        WHEN state = 0 THEN 'standing'
        ELSE 'running'
    END AS run_state,
    count(*) AS n_readings, avg(value) AS mean_value, min(value) AS min_value,
    max(value) AS max_value
FROM valid ASOF LEFT JOIN reports USING (controller, ts)
WHERE NOT is_run_status
GROUP BY ALL
