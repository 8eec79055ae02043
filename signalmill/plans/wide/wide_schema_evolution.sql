WITH stored AS (
    UNPIVOT (SELECT count(COLUMNS(*)) FROM wide_1s) ON COLUMNS(*)
    INTO NAME column_name VALUE n_values
), needed AS (
    SELECT
        lower(code) AS column_name,
        arg_min(if(data_type IN ('Float', 'Boolean'), 'double', 'string'), code) AS new_type
    FROM signal_catalog
    WHERE tier IN ('100mS', '500mS', '1S')
    GROUP BY ALL
)
SELECT
    column_name,
    (row_number() OVER (ORDER BY column_name <> 'ts', column_name))::INT AS column_no,
    CASE
        WHEN column_name = 'ts' THEN 'timestamp'
        WHEN stored.n_values IS NULL THEN new_type
        ELSE 'double'
    END AS column_type,
    stored.n_values IS NULL AS is_new,
    coalesce(stored.n_values, 0) AS n_values
FROM stored FULL JOIN needed USING (column_name)
