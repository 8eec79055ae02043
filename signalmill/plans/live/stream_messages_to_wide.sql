-- uses: first_storable
SELECT date_trunc('minute', ts) AS ts, code, avg(value) AS value
FROM first_storable
WHERE topic = 'rescaled' AND tier IN ('100mS', '500mS', '1S', '1M')
GROUP BY 1, 2
