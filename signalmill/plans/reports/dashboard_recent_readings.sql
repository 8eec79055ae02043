SELECT (row_number() OVER (ORDER BY ts DESC, id DESC))::INT AS recency, ts, browse_name, value
FROM readings
WHERE browse_name IN ('p_main', 'flow')
    AND ts >= (SELECT max(ts) FROM readings) - INTERVAL 10 SECONDS
QUALIFY recency <= 10
