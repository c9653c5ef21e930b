SELECT file_id, 0 AS record_no, '' AS column_name, form, 'missing_columns' AS problem, NULL AS raw_value
FROM {{export_header_check}} WHERE NOT accepted
UNION ALL
SELECT file_id, record_no, '', form, 'cell_count', NULL FROM {{export_records}} WHERE NOT well_formed
UNION ALL
SELECT file_id, record_no, name, form, 'bad_number', raw
FROM {{export_cells}} WHERE given IS NOT NULL AND value IS NULL
