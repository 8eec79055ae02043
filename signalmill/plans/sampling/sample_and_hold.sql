-- uses: settings
WITH sources AS (
    SELECT controller, namespace_index, route_name, ts, epoch_us(ts) AS us, arg_max(value, id) AS value
    FROM readings
    GROUP BY ALL
), ticks AS (
    SELECT DISTINCT
        controller, namespace_index, route_name,
        unnest(range(minute_us // step * step, minute_us + 180_000_000, step)) AS us
    FROM (
        SELECT DISTINCT
            controller, namespace_index, route_name,
            us // 60_000_000 * 60_000_000 AS minute_us,
            update_interval_ms::BIGINT * 1000 AS step
        FROM sources JOIN settings USING (controller, namespace_index, route_name)
        WHERE update_interval_ms > 0
    )
)
SELECT controller, namespace_index, route_name, make_timestamp(ticks.us) AS ts, value, sources.ts AS source_ts
FROM ticks ASOF JOIN sources USING (controller, namespace_index, route_name, us)
WHERE ticks.us - epoch_us(sources.ts) < 120_000_000
