SELECT * FROM wide_1s ORDER BY ts DESC LIMIT 10
