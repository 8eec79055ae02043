-- uses: valid
WITH holds AS (
    SELECT
        controller,
        value <> 0 AS runs,
        epoch_us(ts) AS from_us,
        least(lead(from_us) OVER in_time, from_us + 120_000_000) AS to_us,
        runs AND NOT lag(runs) OVER in_time AND from_us - lag(from_us) OVER in_time <= 120_000_000
            AS starts,
        (from_us // 86_400_000_000 + 1) * 86_400_000_000 AS midnight
    FROM valid
    WHERE browse_name = 'run'
    WINDOW in_time AS (PARTITION BY controller ORDER BY ts, id)
), pieces AS (
    SELECT controller, runs, starts, from_us, least(to_us, midnight) - from_us AS held FROM holds
    UNION ALL
    SELECT controller, runs, false, midnight, to_us - midnight FROM holds WHERE to_us > midnight
)
SELECT
    controller,
    make_timestamp(from_us)::DATE AS day,
    sum(if(runs, held, 0))::BIGINT AS running_us,
    sum(if(runs, 0, held))::BIGINT AS standing_us,
    running_us / sum(held) AS utilization,
    count(*) FILTER (starts) AS n_starts
FROM pieces
GROUP BY 1, 2
