SELECT
    make_timestamp(
        us // 1_000_000 * 1_000_000 + (us % 60_000_000 + 500) // 1000 // 100 * 100_000
    ) AS ts,
    code,
    avg(value) AS value,
    count(*) AS n_readings,
    count(DISTINCT us // 100_000) AS n_true_buckets
FROM (SELECT code, value, epoch_us(ts) AS us FROM readings)
WHERE code IN (SELECT code FROM signal_catalog WHERE tier IN ('100mS', '500mS', '1S', '1M'))
GROUP BY 1, 2
