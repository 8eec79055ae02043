-- uses: valid
WITH marked AS (
    SELECT
        *,
        value <> 0 AS is_on,
        epoch_us(ts) AS us,
        (is_on = lag(is_on) OVER in_time AND us - lag(us) OVER in_time <= 120_000_000) IS NOT TRUE
            AS starts,
        if(lead(us) OVER in_time - us <= 120_000_000, lead(ts) OVER in_time, NULL) AS followed_at
    FROM valid
    WHERE is_run_status
    WINDOW in_time AS (PARTITION BY controller, site, namespace_index, route_name ORDER BY ts)
), numbered AS (
    SELECT
        *,
        count_if(starts) OVER (
            PARTITION BY controller, site, namespace_index, route_name ORDER BY ts
        ) AS run
    FROM marked
)
SELECT
    controller, site, namespace_index, route_name,
    min(ts) AS start_ts,
    max(coalesce(followed_at, ts)) AS end_ts,
    is_on,
    if(count(followed_at) = count(*), 'change', 'silence') AS ended_by,
    epoch_us(end_ts) - epoch_us(start_ts) AS duration_us,
    count(*) AS n_readings
FROM numbered
GROUP BY controller, site, namespace_index, route_name, run, is_on
