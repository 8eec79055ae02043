WITH stored AS (
    UNPIVOT wide_1s ON COLUMNS(* EXCLUDE ts) INTO NAME column_name VALUE cell
), expected AS (
    SELECT date_trunc('second', ts) AS ts, lower(code) AS column_name, avg(value) AS mean
    FROM readings
    WHERE ts < (SELECT max(ts) FROM wide_1s) + INTERVAL 1 SECOND
        AND lower(code) IN (SELECT column_name FROM (DESCRIBE wide_1s))
    GROUP BY ALL
)
SELECT
    column_name,
    make_timestamp(epoch_us(ts))::DATE AS day,
    count(*) FILTER (abs(cell - mean) <= 1e-6) AS n_right,
    count(*) FILTER (abs(cell - mean) > 1e-6) AS n_wrong,
    count(*) FILTER (cell IS NULL) AS n_missing,
    count(*) FILTER (mean IS NULL) AS n_unbacked
FROM stored FULL JOIN expected USING (ts, column_name)
GROUP BY ALL
