WITH answers AS (SELECT form, file_id || '/' || record_no AS row_id, name, value FROM {{export_cells}}),
untidy AS (SELECT form, row_id, value AS raw FROM answers WHERE name = 'primary_resp_name_final')
SELECT form, submission_key, file_id, project, phase_pl, respondent_key, tidy AS primary_resp_name_final,
    COLUMNS('_categ_scw$'), total_sc_final, total_sc_categ
FROM (SELECT *, file_id || '/' || record_no AS row_id FROM {{newest_exported}})
JOIN {{scores_of_answers}} USING (form, row_id)
JOIN {{title_case}} USING (form, row_id)
WHERE consent IS DISTINCT FROM 0
