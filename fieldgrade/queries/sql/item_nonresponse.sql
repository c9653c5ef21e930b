SELECT form, project, phase_pl, name AS input_column, count(*) AS respondents,
    count(*) - count(value) AS missing, missing / respondents AS missing_rate,
    sum(count(*) - count(value)) OVER item / sum(count(*)) OVER item AS form_missing_rate
FROM {{consenting}}
JOIN (SELECT DISTINCT form, input_column AS name FROM scorecard_rules) USING (form)
LEFT JOIN {{submitted_answers}} USING (form, row_id, name)
GROUP BY form, project, phase_pl, name WINDOW item AS (PARTITION BY form, name)
