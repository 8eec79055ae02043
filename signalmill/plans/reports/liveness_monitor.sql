-- uses: settings
WITH seen AS (
    SELECT controller, namespace_index, route_name, max(ts) AS last_ts FROM readings GROUP BY ALL
), states AS (
    SELECT
        controller, namespace_index, route_name, site, browse_name, last_ts,
        epoch_us((SELECT max(ts) FROM readings)) - epoch_us(last_ts) AS silent_us
    FROM settings LEFT JOIN seen USING (controller, namespace_index, route_name)
)
SELECT
    *,
    CASE
        WHEN last_ts IS NULL THEN 'never_seen'
        WHEN silent_us > 120_000_000 THEN 'silent'
        ELSE 'live'
    END AS state,
    bool_and(state <> 'live') OVER (PARTITION BY controller) AS controller_down
FROM states
