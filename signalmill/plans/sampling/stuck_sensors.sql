-- uses: settings
WITH marked AS (
    SELECT
        *,
        (value = lag(value) OVER in_time
            AND epoch_us(ts) - lag(epoch_us(ts)) OVER in_time <= 120_000_000) IS NOT TRUE AS starts
    FROM poll_samples JOIN settings USING (controller, namespace_index, route_name)
    WHERE NOT is_run_status
    WINDOW in_time AS (PARTITION BY controller, namespace_index, route_name ORDER BY ts, seq)
), numbered AS (
    SELECT
        *,
        count_if(starts) OVER (
            PARTITION BY controller, namespace_index, route_name ORDER BY ts, seq
        ) AS run
    FROM marked
)
SELECT
    first(seq ORDER BY ts, seq) AS first_seq, controller, namespace_index, route_name, value,
    min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_samples
FROM numbered
WHERE isfinite(value) AND value <> 0
GROUP BY controller, namespace_index, route_name, value, run
HAVING epoch_us(max(ts)) - epoch_us(min(ts)) >= 60_000_000
