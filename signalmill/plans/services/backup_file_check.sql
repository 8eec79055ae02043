WITH parsed AS (
    SELECT file_name, if(json_valid(body), body, NULL) AS doc FROM spool_files
), opened AS (
    SELECT
        *,
        if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), NULL) AS elements,
        list_filter(elements, lambda element: json_type(element) NOT IN ('OBJECT', 'NULL')) AS odd,
        if(len(odd) = 0, elements, NULL) AS records
    FROM parsed
), checked AS (
    SELECT
        *,
        list_position(
            list_transform(records, lambda record: list_has_all(
                coalesce(json_keys(record), []),
                ['browse_name', 'controller', 'data_type', 'is_run_status', 'namespace_index',
                 'route_name', 'site', 'ts', 'value']
            )),
            false
        )::BIGINT AS bad_record_no
    FROM opened
)
SELECT
    file_name,
    CASE
        WHEN NOT (starts_with(file_name, 'backup_') AND ends_with(file_name, '.json'))
            THEN 'other_name'
        WHEN doc IS NULL THEN 'undecodable'
        WHEN records IS NULL THEN 'not_records'
        WHEN bad_record_no IS NOT NULL THEN 'incomplete_record'
    END AS defect,
    len(records)::INT AS n_records,
    bad_record_no
FROM checked
