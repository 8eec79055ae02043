WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, lag(seq) OVER (
        PARTITION BY controller, namespace_index, route_name ORDER BY ts, seq
    ) AS follows
    FROM poll_samples
), walk AS (
    SELECT seq, true AS is_kept, 0::BIGINT AS n_skipped, epoch_us(ts) AS held_us
    FROM numbered WHERE follows IS NULL
    UNION ALL
    SELECT
        s.seq,
        epoch_us(ts) - held_us >= 60_000_000 AS is_due,
        if(is_kept, 0, n_skipped + 1),
        if(is_due, epoch_us(ts), held_us)
    FROM walk JOIN numbered s ON s.follows = walk.seq
)
SELECT poll_samples.*, n_skipped FROM poll_samples JOIN walk USING (seq) WHERE is_kept
