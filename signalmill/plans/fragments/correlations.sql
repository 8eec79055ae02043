-- The correlation of each two codes of a controller over their common ten-second buckets.
-- uses: valid
WITH means AS (
    SELECT controller, code, epoch_us(ts) // 10_000_000 AS bucket, avg(value) AS mean
    FROM valid
    GROUP BY ALL
)
SELECT
    controller,
    a.code AS code_a,
    b.code AS code_b,
    count(*) AS n_buckets,
    if(min(a.mean) < max(a.mean) AND min(b.mean) < max(b.mean), corr(a.mean, b.mean), NULL)
        AS correlation
FROM means a JOIN means b USING (controller, bucket)
WHERE a.code < b.code
GROUP BY ALL
HAVING count(*) >= 10
