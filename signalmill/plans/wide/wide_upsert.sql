SELECT
    ts, mill_03_vibr, press_01_flow, press_01_p_main, press_01_run, press_01_t_tank, pump_02_flow,
    pump_02_p_main, pump_02_power
FROM (
    SELECT staged.*, press_01_t_tank FROM wide_1s_staged staged LEFT JOIN wide_1s USING (ts)
    UNION ALL BY NAME
    SELECT * FROM wide_1s ANTI JOIN wide_1s_staged USING (ts)
)
