-- Every message and every record of a backup file, with its readable fields.
-- A record has the topic 'backup', its file's name, and its position as seq.
WITH payloads AS (
    SELECT topic, NULL AS file_name, seq, received_at, payload FROM broker_messages
    UNION ALL
    SELECT 'backup', file_name, generate_subscripts(records, 1), NULL, unnest(records)::VARCHAR
    FROM (
        SELECT file_name, json_extract(if(json_valid(body), body, NULL), '$[*]') AS records
        FROM spool_files
        WHERE starts_with(file_name, 'backup_') AND ends_with(file_name, '.json')
    )
), parsed AS (
    SELECT *, if(json_valid(payload), payload, NULL) AS doc FROM payloads
)
SELECT
    topic, file_name, seq, received_at,
    json_type(doc) AS shape,
    list_filter(
        ['browse_name', 'controller', 'data_type', 'is_run_status', 'namespace_index',
         'route_name', 'site', 'tier', 'ts', 'value'],
        lambda name: NOT coalesce(list_contains(json_keys(doc), name), false)
    ) AS absent,
    list_filter(absent, lambda name: name <> 'tier') AS absent_to_load,
    if(json_type(doc, '$.controller') = 'VARCHAR', doc ->> '$.controller', NULL) AS controller,
    if(json_type(doc, '$.site') = 'VARCHAR', doc ->> '$.site', NULL) AS site,
    json_type(doc, '$.namespace_index') AS namespace_type,
    try_cast(doc ->> '$.namespace_index' AS DOUBLE) AS namespace_number,
    if(namespace_type LIKE '%INT', try_cast(namespace_number AS INT), NULL) AS namespace_index,
    if(json_type(doc, '$.route_name') = 'VARCHAR', doc ->> '$.route_name', NULL) AS route_name,
    if(json_type(doc, '$.browse_name') = 'VARCHAR', doc ->> '$.browse_name', NULL) AS browse_name,
    json_type(doc, '$.value') AS value_type,
    CASE
        WHEN value_type IS NULL THEN 'missing'
        WHEN value_type = 'VARCHAR' THEN 'string'
        WHEN value_type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(value_type)
        ELSE 'number'
    END AS value_kind,
    CASE value_kind
        WHEN 'number' THEN (doc ->> '$.value')::DOUBLE
        WHEN 'boolean' THEN (doc ->> '$.value')::BOOLEAN::DOUBLE
    END AS value_number,
    if(value_kind = 'string', doc ->> '$.value', NULL) AS value_text,
    regexp_replace(value_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS stripped,
    if(
        regexp_full_match(
            regexp_replace(stripped, '\d+(_\d+)*', '0', 'g'),
            '(?i)[+-]?(inf|infinity|nan|(0\.?|0?\.0)(e[+-]?0)?)'
        ),
        replace(stripped, '_', '')::DOUBLE,
        value_number
    ) AS number,
    if(json_type(doc, '$.data_type') = 'VARCHAR', doc ->> '$.data_type', NULL) AS data_type,
    if(json_type(doc, '$.processed') = 'BOOLEAN', (doc ->> '$.processed') = 'true', NULL)
        AS processed,
    doc ->> '$.ts' AS ts_text,
    if(
        regexp_full_match(ts_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z'),
        try_cast(ts_text AS TIMESTAMP),
        NULL
    ) AS ts,
    if(json_type(doc, '$.is_run_status') = 'BOOLEAN', (doc ->> '$.is_run_status') = 'true', NULL)
        AS is_run_status,
    if(json_type(doc, '$.tier') = 'VARCHAR', doc ->> '$.tier', NULL) AS tier
FROM parsed
