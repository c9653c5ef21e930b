WITH members AS (SELECT *, [project, phase_pl] AS peers FROM {{current_respondents}} WHERE form = 'farmer')
SELECT submission_key, row_id, project, phase_pl, mfid_key, total_sc_final, total_sc_categ,
    total_sc_avg, total_sc_final_topq
FROM {{with_benchmarks}}
