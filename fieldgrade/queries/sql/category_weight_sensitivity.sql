WITH answers AS {{submitted_answers}},
question_scores AS (
    SELECT * REPLACE (if(category = variant, 0.4, 0.15)::DOUBLE AS category_weight)
    FROM (SELECT *, unnest(['cs', 'pts', 'pp', 'rm', 'ofp']) AS variant FROM {{points_of_answers}})
), compared AS (
    SELECT form, project, phase_pl, variant, base.total_sc_final AS was, stressed.total_sc_final AS becomes,
        list_position(['Red', 'Yellow', 'Green'], stressed.total_sc_categ)
            - list_position(['Red', 'Yellow', 'Green'], base.total_sc_categ) AS move
    FROM {{respondents}} AS base JOIN {{scores_of_points}} AS stressed USING (form, row_id)
)
SELECT form, project, phase_pl, variant AS stressed_category, count(*) AS respondents,
    avg(was) AS base_mean, avg(becomes) AS scenario_mean,
    count(*) FILTER (move > 0) AS moved_up, count(*) FILTER (move < 0) AS moved_down
FROM compared GROUP BY ALL
