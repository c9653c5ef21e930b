SELECT file_id, files.form, list_transform(coalesce(cells, []),
    lambda name: if(name = 'KEY', 'submission_key', replace(lower(name), '-', '_'))) AS header
FROM (SELECT DISTINCT file_id, form FROM export_files) AS files
LEFT JOIN (SELECT * FROM {{export_lines}} WHERE record_no = 0) USING (file_id)
