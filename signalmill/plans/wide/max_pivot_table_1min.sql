-- uses: peaks
SELECT * EXCLUDE (resolution) FROM peaks WHERE resolution = '1M'
