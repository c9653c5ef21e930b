SELECT form, project, phase_pl, respondent_key, count(*) AS scored_rows,
    count(DISTINCT submission_key) AS interviews, min(total_sc_final) AS score_min,
    max(total_sc_final) AS score_max, count(DISTINCT total_sc_categ) AS colours,
    last(row_id ORDER BY received_at, row_id) AS newest_row_id
FROM {{respondents}} WHERE respondent_key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
