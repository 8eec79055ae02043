-- uses: valid
SELECT
    id, code, ts, value,
    count(*) OVER past AS n_baseline,
    avg(value) OVER past AS baseline_mean,
    (value - baseline_mean) / stddev_samp(value) OVER past AS z_score
FROM valid
WHERE NOT is_run_status
WINDOW past AS (
    PARTITION BY controller, site, namespace_index, route_name ORDER BY epoch_us(ts)
    RANGE BETWEEN 60_000_000 PRECEDING AND 1 PRECEDING
)
QUALIFY n_baseline >= 20 AND min(value) OVER past < max(value) OVER past AND abs(z_score) > 4
