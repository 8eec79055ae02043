-- uses: judged
WITH counted AS (
    SELECT * FROM judged
    WHERE topic = 'plant/scaled' AND reason IS NULL
        AND abs(epoch_us(received_at) - epoch_us(ts)) <= 300_000_000
        AND code IN (
            'mill_03_TEMPER', 'mill_03_VIBR', 'press_01_FLOW', 'press_01_P_MAIN',
            'press_01_RUN', 'pump_02_P_MAIN', 'pump_02_POWER'
        )
    QUALIFY row_number() OVER (
        PARTITION BY controller, site, namespace_index, route_name, ts ORDER BY seq
    ) = 1
)
SELECT
    date_trunc('second', ts) AS ts,
    avg(value) FILTER (code = 'mill_03_TEMPER') AS mill_03_temper,
    avg(value) FILTER (code = 'mill_03_VIBR') AS mill_03_vibr,
    avg(value) FILTER (code = 'press_01_FLOW') AS press_01_flow,
    avg(value) FILTER (code = 'press_01_P_MAIN') AS press_01_p_main,
    avg(value) FILTER (code = 'press_01_RUN') AS press_01_run,
    avg(value) FILTER (code = 'pump_02_P_MAIN') AS pump_02_p_main,
    avg(value) FILTER (code = 'pump_02_POWER') AS pump_02_power
FROM counted
GROUP BY 1
