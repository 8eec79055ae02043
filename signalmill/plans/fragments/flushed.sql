-- The scaled messages that enter the loader's buffer, with their flush batch.
-- uses: judged
SELECT
    *,
    make_timestamp(epoch_us(received_at) // 120_000_000 * 120_000_000) AS window_start,
    ((row_number() OVER (PARTITION BY window_start ORDER BY seq) - 1) // 10_000 + 1)::INT
        AS batch_no
FROM judged
WHERE topic = 'plant/scaled' AND absent_to_load = []
