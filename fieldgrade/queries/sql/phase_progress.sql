WITH visits AS (
    SELECT * FROM {{current_respondents}}
    WHERE respondent_key IS NOT NULL AND phase_pl IN ('Baseline', 'Midline', 'Endline')
    QUALIFY row_number() OVER (
        PARTITION BY form, project, respondent_key, phase_pl ORDER BY received_at DESC, row_id DESC) = 1
)
SELECT form, project, respondent_key,
    max(total_sc_final) FILTER (phase_pl = 'Baseline') AS baseline_score,
    max(total_sc_final) FILTER (phase_pl = 'Midline') AS midline_score,
    max(total_sc_final) FILTER (phase_pl = 'Endline') AS endline_score,
    round(endline_score - baseline_score, 1) AS score_change,
    max(total_sc_categ) FILTER (phase_pl = 'Baseline') AS baseline_categ,
    max(total_sc_categ) FILTER (phase_pl = 'Endline') AS endline_categ,
    CASE WHEN score_change IS NOT NULL THEN 'both' WHEN baseline_score IS NOT NULL THEN 'baseline_only'
        WHEN endline_score IS NOT NULL THEN 'endline_only' ELSE 'midline_only' END AS panel_status
FROM visits GROUP BY form, project, respondent_key
