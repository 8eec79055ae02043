-- uses: valid
WITH RECURSIVE passes AS (
    SELECT 0 AS pass, controller, site, namespace_index, route_name, value
    FROM valid
    WHERE NOT is_run_status
    UNION ALL
    SELECT pass + 1, controller, site, namespace_index, route_name, value
    FROM passes
    WHERE pass < 10
    WINDOW series AS (PARTITION BY controller, site, namespace_index, route_name)
    QUALIFY min(value) OVER series = max(value) OVER series
        OR abs(value - avg(value) OVER series) <= 3 * stddev_samp(value) OVER series
), summaries AS (
    SELECT
        pass, controller, site, namespace_index, route_name, count(*) AS n, avg(value) AS mean,
        stddev_samp(value) AS spread, min(value) AS low, max(value) AS high
    FROM passes
    GROUP BY ALL
)
SELECT
    controller, site, namespace_index, route_name,
    max(n) AS n_readings, min(n) AS n_kept, (count(DISTINCT n) - 1)::INT AS n_rounds,
    last(mean ORDER BY pass) AS mean_value, last(spread ORDER BY pass) AS stddev_value,
    max(low) AS low_value, min(high) AS high_value
FROM summaries
GROUP BY ALL
