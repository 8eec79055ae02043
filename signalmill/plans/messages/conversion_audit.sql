-- uses: judged
SELECT
    code,
    if(value_type = 'DOUBLE', 'float', 'string') AS source_kind,
    value::INT AS sentinel,
    count(*) AS n_messages,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM judged
WHERE topic = 'plant/scaled' AND reason IS NULL AND value_type IN ('DOUBLE', 'VARCHAR')
    AND value IN (-9999, -9998, -9997, -9996, -9995, -9994, -9993)
GROUP BY ALL
