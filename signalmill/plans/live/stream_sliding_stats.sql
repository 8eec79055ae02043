-- uses: valid
SELECT
    code,
    make_timestamp((epoch_us(ts) // 60_000_000 - back) * 60_000_000) AS window_start,
    count(*) AS n_readings,
    avg(value) AS mean_value,
    min(value) AS min_value,
    max(value) AS max_value
FROM (SELECT *, unnest(range(5)) AS back FROM valid)
GROUP BY ALL
