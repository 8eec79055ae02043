-- uses: first_storable
SELECT
    seq,
    (SELECT coalesce(max(id), 0) FROM readings) + row_number() OVER (ORDER BY seq) AS id,
    code,
    ts
FROM first_storable ANTI JOIN readings USING (controller, site, namespace_index, route_name, ts)
WHERE topic = 'plant/scaled'
