WITH dated AS (
    SELECT
        *,
        make_timestamp(epoch_us(ts))::DATE AS day,
        value IN (-9999, -9998, -9997, -9996, -9995, -9994, -9993) AS is_bad
    FROM readings
)
SELECT
    CASE grouping(site, controller, day)
        WHEN 0 THEN 'day' WHEN 1 THEN 'controller' WHEN 3 THEN 'site' ELSE 'all'
    END AS scope,
    site, controller, day,
    count(*) AS n_readings,
    count(*) FILTER (value = -9999) AS n_none,
    count(*) FILTER (value = -9998) AS n_inf,
    count(*) FILTER (value = -9997) AS n_neg_inf,
    count(*) FILTER (value = -9996) AS n_nan,
    count(*) FILTER (value = -9995) AS n_empty_string,
    count(*) FILTER (value = -9994) AS n_invalid_string,
    count(*) FILTER (value = -9993) AS n_invalid_type,
    avg(is_bad::INT) AS bad_share,
    count(DISTINCT code) FILTER (is_bad) AS n_bad_codes
FROM dated
GROUP BY ROLLUP (site, controller, day)
HAVING count(*) > 0
