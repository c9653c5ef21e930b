WITH forms AS (
    SELECT form, list(name) AS known, list(name ORDER BY name)
        FILTER (name NOT SIMILAR TO 'row_id|received_at|pts_ledger|rm_insurance|shed_size_\d+') AS required
    FROM {{form_columns}} GROUP BY ALL
)
SELECT file_id, form, len(header)::INTEGER AS header_columns,
    len([name FOR name IN header IF name SIMILAR TO 'shed_size_\d+'])::INTEGER AS shed_columns,
    coalesce(array_to_string([name FOR name IN required IF NOT list_contains(header, name)], ','), '')
        AS missing_columns,
    coalesce(array_to_string(list_sort(list_distinct([name FOR name IN header
        IF NOT list_contains(known, name) AND name NOT SIMILAR TO 'shed_size_\d+'])), ','), '')
        AS unknown_columns,
    list_has_all(header, required) AS accepted
FROM {{export_headers}} JOIN forms USING (form)
