-- uses: policy
SELECT
    controller, namespace_index, route_name,
    bool_or(decided.seq IS NOT NULL) AS configured,
    count(*) AS n_samples,
    count(*) FILTER (reason = 'warmup') AS n_warmup,
    count(*) FILTER (reason = 'all') AS n_all,
    count(*) FILTER (reason = 'change') AS n_change,
    count(*) FILTER (reason = 'deadband') AS n_deadband,
    count(*) FILTER (reason = 'heartbeat') AS n_heartbeat,
    count(*) FILTER (reason IS NULL) AS n_suppressed,
    count(reason) / count(*) AS published_share
FROM poll_samples
LEFT JOIN (SELECT seq, reason FROM policy WHERE NOT live) AS decided USING (seq)
GROUP BY ALL
