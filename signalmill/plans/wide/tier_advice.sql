WITH counted AS (
    SELECT
        code,
        count(*) AS n_readings,
        count(DISTINCT epoch_us(ts) // 100_000) AS n_cells_100ms,
        count(DISTINCT epoch_us(ts) // 500_000) AS n_cells_500ms,
        count(DISTINCT epoch_us(ts) // 1_000_000) AS n_cells_1s,
        count(DISTINCT epoch_us(ts) // 60_000_000) AS n_cells_1m
    FROM readings
    GROUP BY code
)
SELECT
    counted.*,
    tier AS catalog_tier,
    CASE
        WHEN n_cells_1m >= 0.9::DOUBLE * n_cells_100ms THEN '1M'
        WHEN n_cells_1s >= 0.9::DOUBLE * n_cells_100ms THEN '1S'
        WHEN n_cells_500ms >= 0.9::DOUBLE * n_cells_100ms THEN '500mS'
        ELSE '100mS'
    END AS advised_tier
FROM counted LEFT JOIN signal_catalog USING (code)
