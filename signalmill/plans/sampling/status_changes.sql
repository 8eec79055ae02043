-- uses: settings
SELECT poll_samples.*, lag(value) OVER in_time AS previous_value, lag(ts) OVER in_time AS previous_ts
FROM poll_samples JOIN settings USING (controller, namespace_index, route_name)
WHERE is_run_status
WINDOW in_time AS (PARTITION BY controller, namespace_index, route_name ORDER BY ts, seq)
QUALIFY (value = previous_value AND NOT isnan(value)) IS NOT TRUE
