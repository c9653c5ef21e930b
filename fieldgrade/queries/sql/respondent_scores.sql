SELECT form, row_id, respondent_key, COLUMNS('_categ_scw$'), total_sc, total_sc_final, total_sc_categ
FROM {{respondents}}
