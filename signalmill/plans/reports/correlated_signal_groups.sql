-- uses: valid, correlations
WITH RECURSIVE links AS (
    SELECT controller, unnest([code_a, code_b]) AS reached, unnest([code_b, code_a]) AS other
    FROM correlations
    WHERE abs(correlation) >= 0.9
), reach AS (
    SELECT controller, code, code AS reached FROM valid
    UNION
    SELECT controller, code, other FROM reach JOIN links USING (controller, reached)
)
SELECT controller, code, min(reached) AS group_code, count(*) AS group_size FROM reach GROUP BY ALL
