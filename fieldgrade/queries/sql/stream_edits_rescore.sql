SELECT submission_key, row_id, project, phase_pl, pts_bk, ee_reg, total_sc, total_sc_final, total_sc_categ
FROM {{edited_respondents}} WHERE form = 'retailer'
