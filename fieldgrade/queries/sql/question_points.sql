WITH answers AS {{submitted_answers}}
SELECT form, row_id, question, category, earned AS points, earned * question_weight AS weighted_points
FROM {{points_of_answers}} SEMI JOIN {{consenting}} USING (form, row_id)
