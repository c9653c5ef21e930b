SELECT form, project, phase_pl, variable_name, code, label, count(*) AS respondents,
    nullif(count(code), 0) / sum(count(code)) OVER (PARTITION BY form, project, phase_pl, variable_name)
        AS share_of_answers,
    avg(total_sc_final) AS score_mean
FROM {{decode_answer_labels}} JOIN {{respondents}} USING (form, row_id)
GROUP BY form, project, phase_pl, variable_name, code, label
