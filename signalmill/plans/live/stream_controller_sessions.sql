WITH marked AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY controller ORDER BY ts) AS gap
    FROM readings
), numbered AS (
    SELECT *, count(*) FILTER (gap > 120_000_000) OVER (PARTITION BY controller ORDER BY ts) AS run
    FROM marked
)
SELECT
    controller, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_readings,
    count(DISTINCT code) AS n_codes
FROM numbered
GROUP BY controller, run
