-- The peaks of the panel's signals at each resolution.
-- uses: bucketed
SELECT
    resolution,
    bucket AS ts,
    max(value) FILTER (code = 'mill_03_TEMPER') AS mill_03_temper,
    max(value) FILTER (code = 'mill_03_VIBR') AS mill_03_vibr,
    max(value) FILTER (code = 'press_01_FLOW') AS press_01_flow,
    max(value) FILTER (code = 'press_01_P_MAIN') AS press_01_p_main,
    max(value) FILTER (code = 'press_01_RUN') AS press_01_run,
    max(value) FILTER (code = 'pump_02_P_MAIN') AS pump_02_p_main,
    max(value) FILTER (code = 'pump_02_POWER') AS pump_02_power
FROM bucketed
GROUP BY resolution, bucket
