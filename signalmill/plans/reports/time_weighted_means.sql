WITH holds AS (
    SELECT
        *,
        epoch_us(ts) AS from_us,
        least(
            lead(from_us) OVER (
                PARTITION BY controller, site, namespace_index, route_name ORDER BY ts
            ),
            from_us + 120_000_000
        ) AS to_us
    FROM readings
), pieces AS (
    SELECT *, unnest(range(from_us // 60_000_000 * 60_000_000, to_us, 60_000_000)) AS minute_us
    FROM holds
    WHERE value NOT IN (-9999, -9998, -9997, -9996, -9995, -9994, -9993)
)
SELECT
    controller, site, namespace_index, route_name, make_timestamp(minute_us) AS ts,
    sum(held)::BIGINT AS covered_us, sum(value::DOUBLE * held) / sum(held) AS weighted_mean
FROM (
    SELECT *, least(to_us, minute_us + 60_000_000) - greatest(from_us, minute_us) AS held
    FROM pieces
)
GROUP BY 1, 2, 3, 4, 5
