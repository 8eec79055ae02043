-- Every reading at every resolution, with its bucket.
-- uses: resolutions
SELECT readings.*, resolution, make_timestamp(epoch_us(ts) // width * width) AS bucket
FROM (SELECT *, unnest(['100mS', '500mS', '1S', '1M']) AS at_tier FROM readings) AS readings
JOIN resolutions ON resolution = at_tier
