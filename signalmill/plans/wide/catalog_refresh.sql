-- uses: discovered
WITH variants AS (
    SELECT code, count(*) AS n_variants
    FROM (
        SELECT DISTINCT code, browse_name, controller, site, is_run_status, data_type, tier
        FROM readings
    )
    GROUP BY ALL
)
SELECT
    discovered.*,
    CASE
        WHEN code NOT IN (SELECT code FROM signal_catalog) THEN 'inserted'
        WHEN code IN (SELECT code FROM (FROM discovered EXCEPT FROM signal_catalog)) THEN 'updated'
        ELSE 'unchanged'
    END AS outcome,
    n_variants
FROM discovered JOIN variants USING (code)
UNION ALL
SELECT *, 'retained', 0 FROM signal_catalog ANTI JOIN discovered USING (code)
