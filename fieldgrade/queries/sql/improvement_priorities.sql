WITH answers AS {{submitted_answers}},
gains AS (
    SELECT form, row_id, respondent_key, question, category,
        round_even((100 - coalesce(earned, 0)) * question_weight * category_weight * 1e6, 0) / 1e6 AS gain
    FROM {{points_of_answers}} JOIN {{consenting}} USING (form, row_id)
)
SELECT form, row_id,
    row_number() OVER (PARTITION BY form, row_id ORDER BY gain DESC, question)::INTEGER AS priority,
    respondent_key, question, category, gain
FROM gains WHERE gain > 0 QUALIFY priority <= 3
