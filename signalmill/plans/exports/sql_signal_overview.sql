SELECT
    code,
    c.tier IS NOT NULL AS in_catalog,
    c.tier AS catalog_tier,
    lower(code) IN (SELECT column_name FROM (DESCRIBE wide_1s) WHERE column_name <> 'ts')
        AS in_wide,
    count(id) AS n_readings,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    last(value ORDER BY ts, id) AS last_value
FROM signal_catalog c FULL JOIN readings USING (code)
GROUP BY 1, 2, 3, 4
