WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, lag(seq) OVER (
        PARTITION BY controller, namespace_index, route_name ORDER BY ts, seq
    ) AS follows
    FROM poll_samples
    WHERE isfinite(value)
), walk AS (
    SELECT seq, true AS is_kept, NULL::DOUBLE AS previous_kept, value AS held
    FROM numbered WHERE follows IS NULL
    UNION ALL
    SELECT
        s.seq, abs(value - held) / (abs(held) + 1e-9) >= 0.05 AS moves, held, if(moves, value, held)
    FROM walk JOIN numbered s ON s.follows = walk.seq
)
SELECT poll_samples.*, previous_kept FROM poll_samples JOIN walk USING (seq) WHERE is_kept
