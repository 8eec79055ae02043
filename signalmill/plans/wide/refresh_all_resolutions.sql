-- uses: discovered, resolutions, bucketed
WITH catalog AS (
    FROM discovered UNION ALL FROM signal_catalog ANTI JOIN discovered USING (code)
), wide_columns AS (
    SELECT
        wanted.resolution,
        code,
        if(data_type IN ('Float', 'Boolean'), 'double', 'string') AS column_type
    FROM catalog
    JOIN resolutions own ON own.resolution = tier
    JOIN resolutions wanted ON wanted.width >= own.width
), cells AS (
    SELECT resolution, code, bucket, avg(value) AS cell FROM bucketed GROUP BY ALL
)
SELECT
    resolution, code, column_type, count(cell) AS n_cells, min(bucket) AS first_ts,
    max(bucket) AS last_ts, min(cell) AS min_cell, max(cell) AS max_cell
FROM wide_columns LEFT JOIN cells USING (resolution, code)
GROUP BY ALL
