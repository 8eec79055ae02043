-- The publish policy, one sample at a time, with the reason for each published sample.
-- Samples are taken once in time order, and once (live) in order of arrival without late ones.
-- uses: settings
WITH RECURSIVE on_time AS (
    SELECT * FROM poll_samples
    QUALIFY ts = max(ts) OVER (PARTITION BY controller, namespace_index, route_name ORDER BY seq)
), numbered AS MATERIALIZED (
    SELECT
        *,
        dense_rank() OVER (ORDER BY live, controller, namespace_index, route_name) AS lane,
        row_number() OVER (
            PARTITION BY live, controller, namespace_index, route_name ORDER BY ts, seq
        ) AS place
    FROM (SELECT false AS live, * FROM poll_samples UNION ALL SELECT true, * FROM on_time)
    JOIN settings USING (controller, namespace_index, route_name)
), walk AS (
    SELECT lane, place, 'warmup' AS reason, value AS held, epoch_us(ts) AS held_us
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT
        s.lane,
        s.place,
        CASE
            WHEN s.place <= 10 THEN 'warmup'
            WHEN publish_all THEN 'all'
            WHEN is_run_status AND (value = held AND NOT isnan(value)) IS NOT TRUE THEN 'change'
            WHEN NOT is_run_status
                AND nullif(abs(value - held) / (abs(held) + 1e-9), 'NaN') >= variation_threshold
                THEN 'deadband'
            WHEN epoch_us(ts) - held_us >= 60_000_000
                AND (is_run_status OR value IS NOT NULL OR held IS NULL) THEN 'heartbeat'
        END AS why,
        if(why IS NULL, held, value),
        if(why IS NULL, held_us, epoch_us(ts))
    FROM walk JOIN numbered s ON s.lane = walk.lane AND s.place = walk.place + 1
)
SELECT numbered.*, reason FROM numbered JOIN walk USING (lane, place)
