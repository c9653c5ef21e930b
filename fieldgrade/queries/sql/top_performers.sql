WITH standing AS (
    SELECT * FROM {{current_respondents}} WHERE respondent_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY form, project, phase_pl, respondent_key ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT form, project, phase_pl,
    row_number() OVER (PARTITION BY form, project, phase_pl
        ORDER BY total_sc_final DESC, total_sc DESC, row_id)::INTEGER AS place,
    respondent_key, row_id, tidy['primary_resp_name_final'] AS primary_resp_name_final,
    total_sc, total_sc_final, total_sc_categ
FROM standing JOIN {{tidied}} USING (form, row_id) QUALIFY place <= 10
