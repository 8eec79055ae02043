-- uses: settings
WITH polls AS (
    SELECT controller, namespace_index, route_name, update_interval_ms, epoch_us(ts) AS us, count(*) AS n
    FROM poll_samples JOIN settings USING (controller, namespace_index, route_name)
    GROUP BY ALL
), steps AS (
    SELECT *, us - lag(us) OVER (
        PARTITION BY controller, namespace_index, route_name ORDER BY us
    ) AS step
    FROM polls
), signals AS (
    SELECT
        controller, namespace_index, route_name, update_interval_ms,
        count(*) AS n_polls,
        sum(n - 1)::BIGINT AS n_repeats,
        count(*) FILTER (step > 120_000_000) AS n_pauses,
        count(*) FILTER (step <= 120_000_000 AND step > 2000::BIGINT * update_interval_ms)
            AS n_stalls,
        list(step ORDER BY step) FILTER (step <= 120_000_000) AS sorted
    FROM steps
    GROUP BY ALL
)
SELECT
    * EXCLUDE (sorted),
    sorted[(len(sorted) + 1) // 2] AS median_step_us,
    sorted[(99 * len(sorted) + 99) // 100] AS p99_step_us,
    sorted[-1] AS max_step_us
FROM signals
