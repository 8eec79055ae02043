-- Each code with the attributes of its newest reading.
SELECT
    code, browse_name, controller, site, is_run_status, data_type, tier,
    if(tier IN ('100mS', '500mS', '1S', '1M'), tier, NULL) AS frequency
FROM readings
QUALIFY row_number() OVER (PARTITION BY code ORDER BY ts DESC, id DESC) = 1
