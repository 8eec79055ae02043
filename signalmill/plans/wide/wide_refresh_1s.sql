WITH selected AS (
    SELECT code, lower(code) AS column_name
    FROM signal_catalog
    WHERE tier IN ('100mS', '500mS', '1S')
), pending AS (
    SELECT date_trunc('second', ts) AS ts, code, value
    FROM readings
    WHERE (readings.ts < (SELECT max(ts) FROM wide_1s)) IS NOT TRUE AND EXISTS (FROM selected)
), cells AS (
    SELECT ts, column_name, avg(value) AS value FROM pending JOIN selected USING (code) GROUP BY ALL
    UNION ALL
    SELECT ts, column_name, value
    FROM (UNPIVOT wide_1s ON COLUMNS(* EXCLUDE (ts)) INTO NAME column_name VALUE value)
    WHERE ts NOT IN (SELECT ts FROM pending)
        OR column_name NOT IN (SELECT column_name FROM selected)
)
SELECT ts, coalesce(column_name, '') AS column_name, value
FROM (SELECT ts FROM wide_1s UNION SELECT ts FROM pending) LEFT JOIN cells USING (ts)
