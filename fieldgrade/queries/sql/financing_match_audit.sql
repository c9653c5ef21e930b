WITH answers AS {{submitted_answers}},
published AS {{points_of_answers}},
by_token AS (
    SELECT form, row_id, ofp_current_fin, coalesce(arg_min(points, rule_id)
        FILTER (list_contains(string_split(ofp_current_fin, ' '), code::VARCHAR)), 0) AS token_points
    FROM {{consenting}} JOIN scorecard_rules USING (form) WHERE question = 'ofp_current_fin' GROUP BY ALL
), question_scores AS (
    SELECT *, 'published' AS variant FROM published
    UNION ALL
    SELECT published.* REPLACE (if(question = 'ofp_current_fin', token_points, earned) AS earned), 'token'
    FROM published JOIN by_token USING (form, row_id)
), variants AS {{scores_of_points}}
SELECT form, row_id, ofp_current_fin, earned AS substring_points, token_points,
    was.total_sc_final, strict.total_sc_final AS token_sc_final,
    was.total_sc_categ, strict.total_sc_categ AS token_sc_categ
FROM by_token
JOIN published USING (form, row_id)
JOIN variants AS was USING (form, row_id)
JOIN variants AS strict USING (form, row_id)
WHERE question = 'ofp_current_fin' AND earned <> token_points
    AND was.variant = 'published' AND strict.variant = 'token'
