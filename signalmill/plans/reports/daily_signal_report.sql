-- uses: valid
WITH days AS (
    SELECT
        controller, site, namespace_index, route_name,
        make_timestamp(epoch_us(ts))::DATE AS day,
        count(good) AS n_valid, count(*) - count(good) AS n_sentinels,
        min(good) AS min_value, max(good) AS max_value, avg(good) AS mean_value,
        stddev_samp(good) AS stddev_value, list(good ORDER BY good NULLS LAST) AS sorted
    FROM readings LEFT JOIN (SELECT id, value AS good FROM valid) USING (id)
    WHERE NOT is_run_status
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sorted),
    sorted[(n_valid + 1) // 2] AS median_value,
    sorted[(95 * n_valid + 99) // 100] AS p95_value
FROM days
