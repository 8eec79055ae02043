-- The tiers with their bucket widths in microseconds.
SELECT *
FROM (VALUES ('100mS', 100_000), ('500mS', 500_000), ('1S', 1_000_000), ('1M', 60_000_000))
    AS tiers (resolution, width)
