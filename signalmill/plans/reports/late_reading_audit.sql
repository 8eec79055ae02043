WITH marked AS (
    SELECT
        controller,
        epoch_us(ts) AS us,
        max(us) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM readings
)
SELECT
    controller,
    make_timestamp(us)::DATE AS day,
    count(*) AS n_readings,
    count(*) FILTER (us < mark) AS n_late,
    count(*) FILTER (us // 1_000_000 < mark // 1_000_000) AS n_behind_1s,
    count(*) FILTER (us // 60_000_000 < mark // 60_000_000) AS n_behind_1min,
    greatest(max(mark - us), 0) AS max_late_us
FROM marked
GROUP BY ALL
