SELECT
    code, high_water_mark, count(*) AS n_pending,
    count(DISTINCT date_trunc('second', ts)) AS n_seconds, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, (SELECT max(ts) FROM wide_1s) AS high_water_mark FROM readings)
WHERE high_water_mark IS NULL OR ts >= high_water_mark
GROUP BY ALL
