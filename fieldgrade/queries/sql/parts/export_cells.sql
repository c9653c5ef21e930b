SELECT * EXCLUDE (column_type),
    if(raw IN ('', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', 'NaN',
        'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'), NULL, raw) AS given,
    CASE if(regexp_full_match(name, 'shed_size_\d+'), 'DOUBLE', column_type)
        WHEN 'DOUBLE' THEN if(regexp_full_match(given, '-?\d+(\.\d+)?'), given, NULL)
        WHEN 'INTEGER' THEN try_cast(regexp_extract(given, '^(-?\d+)(\.0+)?$', 1) AS INTEGER)::VARCHAR
        WHEN 'BIGINT' THEN try_cast(regexp_extract(given, '^(-?\d+)(\.0+)?$', 1) AS BIGINT)::VARCHAR
        ELSE given
    END AS value
FROM (
    SELECT file_id, form, landed_at, record_no, unnest(header) AS name, unnest(cells) AS raw
    FROM {{export_records}} WHERE well_formed
)
LEFT JOIN {{form_columns}} USING (form, name)
