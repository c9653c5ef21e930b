WITH question_scores AS (SELECT *, '' AS variant FROM {{points_of_answers}})
SELECT * EXCLUDE (variant) FROM {{scores_of_points}}
