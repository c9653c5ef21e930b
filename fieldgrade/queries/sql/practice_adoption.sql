WITH items AS (
    SELECT form, project, input_column, question, phase_pl,
        (coalesce(value, if(fill_zero, '0', NULL)) = '1')::INTEGER AS used
    FROM {{consenting}}
    JOIN (SELECT *, input_column AS name FROM scorecard_rules WHERE rule_kind = 'checklist') USING (form)
    LEFT JOIN {{submitted_answers}} USING (form, row_id, name)
    WHERE phase_pl IN ('Baseline', 'Endline')
)
SELECT form, project, input_column, question,
    count(used) FILTER (phase_pl = 'Baseline') AS baseline_answers,
    count(used) FILTER (phase_pl = 'Endline') AS endline_answers,
    avg(used) FILTER (phase_pl = 'Baseline') AS baseline_rate,
    avg(used) FILTER (phase_pl = 'Endline') AS endline_rate,
    endline_rate - baseline_rate AS rate_change
FROM items GROUP BY form, project, input_column, question
