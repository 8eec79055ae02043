-- uses: valid
WITH means AS (
    SELECT
        epoch_us(ts) // 1_000_000 AS second_no,
        avg(value) FILTER (code = 'mill_03_TEMPER') AS mill_03_temper,
        avg(value) FILTER (code = 'mill_03_VIBR') AS mill_03_vibr,
        avg(value) FILTER (code = 'press_01_FLOW') AS press_01_flow,
        avg(value) FILTER (code = 'press_01_P_MAIN') AS press_01_p_main,
        avg(value) FILTER (code = 'press_01_RUN') AS press_01_run,
        avg(value) FILTER (code = 'pump_02_P_MAIN') AS pump_02_p_main,
        avg(value) FILTER (code = 'pump_02_POWER') AS pump_02_power
    FROM valid
    WHERE code IN (
            'mill_03_TEMPER', 'mill_03_VIBR', 'press_01_FLOW', 'press_01_P_MAIN',
            'press_01_RUN', 'pump_02_P_MAIN', 'pump_02_POWER'
        )
    GROUP BY 1
)
SELECT
    make_timestamp(second_no * 1_000_000) AS ts,
    last_value(COLUMNS(* EXCLUDE (second_no)) IGNORE NULLS)
        OVER (ORDER BY second_no RANGE BETWEEN 120 PRECEDING AND CURRENT ROW)
FROM means
