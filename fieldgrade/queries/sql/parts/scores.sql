WITH answers AS {{submitted_answers}}
SELECT * FROM {{scores_of_answers}}
