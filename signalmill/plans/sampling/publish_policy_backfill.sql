-- uses: policy
SELECT seq, controller, namespace_index, route_name, ts, value, reason
FROM policy
WHERE NOT live AND reason IS NOT NULL
