-- uses: settings
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, lag(seq) OVER (
        PARTITION BY controller, namespace_index, route_name ORDER BY ts, seq
    ) AS follows
    FROM poll_samples JOIN settings USING (controller, namespace_index, route_name)
    WHERE NOT is_run_status AND abs(value) < 1e9
), walk AS (
    SELECT
        seq, unnest([0.005, 0.01, 0.02, 0.05, 0.1]::DOUBLE[]) AS threshold, true AS is_kept,
        value AS held, epoch_us(ts) AS held_us
    FROM numbered WHERE follows IS NULL
    UNION ALL
    SELECT
        s.seq,
        threshold,
        abs(value - held) / (abs(held) + 1e-9) >= threshold
            OR epoch_us(ts) - held_us >= 60_000_000 AS keeps,
        if(keeps, value, held),
        if(keeps, epoch_us(ts), held_us)
    FROM walk JOIN numbered s ON s.follows = walk.seq
)
SELECT
    controller, namespace_index, route_name, threshold,
    count(*) AS n_samples,
    count(*) FILTER (is_kept) AS n_kept,
    avg(abs(value - held)) AS mean_error,
    max(abs(value - held)) AS max_error
FROM poll_samples JOIN walk USING (seq)
GROUP BY ALL
