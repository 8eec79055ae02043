-- uses: flushed
SELECT
    window_start, batch_no, count(*) AS n_records, min(seq) AS first_seq, max(seq) AS last_seq,
    count(DISTINCT browse_name) AS n_browse_names, min(ts) AS min_ts, max(ts) AS max_ts,
    if(count(*) = 10_000, 'size', 'time') AS flushed_by
FROM flushed
GROUP BY window_start, batch_no
