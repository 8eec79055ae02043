-- The cells of the wide table of each resolution; a row without cells has the code ''.
-- uses: resolutions, bucketed
WITH cells AS (
    SELECT b.resolution, bucket, b.code, avg(value) AS value
    FROM bucketed b
    JOIN signal_catalog c USING (code)
    JOIN resolutions own ON own.resolution = c.tier
    JOIN resolutions wanted ON wanted.resolution = b.resolution
    WHERE own.width <= wanted.width
    GROUP BY ALL
)
SELECT resolution, bucket AS ts, coalesce(code, '') AS code, value
FROM (SELECT DISTINCT resolution, bucket FROM bucketed)
JOIN resolutions USING (resolution)
LEFT JOIN cells USING (resolution, bucket)
WHERE width >= (SELECT min(width) FROM signal_catalog JOIN resolutions ON resolution = tier)
