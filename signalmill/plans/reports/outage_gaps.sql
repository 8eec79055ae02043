WITH gaps AS (
    SELECT
        controller, site, namespace_index, route_name,
        lag(ts) OVER (PARTITION BY controller, site, namespace_index, route_name ORDER BY ts)
            AS gap_start,
        ts AS gap_end,
        epoch_us(gap_end) - epoch_us(gap_start) AS gap_us
    FROM readings
    QUALIFY gap_us > 120_000_000
)
SELECT
    *,
    (
        SELECT count(*) FROM readings r
        WHERE r.controller = gaps.controller
            AND epoch_us(r.ts) > epoch_us(gap_start) + 60_000_000
            AND epoch_us(r.ts) < epoch_us(gap_end) - 60_000_000
    ) AS n_other_readings
FROM gaps
