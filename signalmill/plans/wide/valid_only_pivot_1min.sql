-- uses: valid
SELECT
    date_trunc('minute', r.ts) AS ts, r.code, count(*) AS n_readings,
    count(*) - count(valid.id) AS n_sentinels, avg(r.value) AS plain_mean,
    avg(valid.value) AS valid_mean
FROM readings r LEFT JOIN valid USING (id)
GROUP BY 1, 2
