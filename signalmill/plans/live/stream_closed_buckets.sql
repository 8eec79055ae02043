WITH marked AS (
    SELECT
        *,
        date_trunc('second', ts) AS bucket,
        bucket + INTERVAL 301 SECOND AS closes_at,
        max(ts) OVER () AS newest,
        max(ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM readings
)
SELECT 'mean' AS kind, min(id) AS id, code, bucket AS ts, avg(value) AS value, count(*) AS n_readings
FROM marked
WHERE (closes_at <= newest_before) IS NOT TRUE AND closes_at <= newest
GROUP BY code, bucket
UNION ALL
SELECT 'late', id, code, ts, value::DOUBLE, 1 FROM marked WHERE closes_at <= newest_before
