SELECT * FROM metric_points WHERE ts >= (SELECT max(ts) FROM metric_points) - INTERVAL 720 HOURS
