-- uses: flushed
WITH batches AS (
    SELECT
        window_start,
        batch_no,
        min(seq) AS first_seq,
        concat(
            'backup_', arg_min(ts_text, seq) FILTER (ts IS NOT NULL),
            '_', arg_max(ts_text, seq) FILTER (ts IS NOT NULL), '.json'
        ) AS spool_name,
        count(*) AS n_records,
        count(reason) AS n_quarantined
    FROM flushed
    GROUP BY ALL
), appended AS (
    SELECT first_seq
    FROM flushed
    JOIN batches USING (window_start, batch_no)
    ANTI JOIN readings USING (controller, site, namespace_index, route_name, ts)
    WHERE reason IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY controller, site, namespace_index, route_name, ts ORDER BY spool_name, seq
    ) = 1
)
SELECT
    first_seq,
    spool_name,
    n_records,
    (SELECT count(*) FROM appended WHERE appended.first_seq = batches.first_seq) AS n_appended,
    n_quarantined
FROM batches
