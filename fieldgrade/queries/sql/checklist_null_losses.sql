WITH checklists AS (
    SELECT form, row_id, project, phase_pl, question,
        bool_or(value IS NULL AND NOT fill_zero) AS is_wiped, count(value) > 0 AS is_started,
        sum(coalesce(try_cast(value AS DOUBLE), 0) * points) * max(question_weight) * max(category_weight) AS worth
    FROM {{consenting}}
    JOIN (SELECT *, input_column AS name FROM scorecard_rules WHERE rule_kind = 'checklist') USING (form)
    LEFT JOIN {{submitted_answers}} USING (form, row_id, name)
    GROUP BY ALL
)
SELECT form, project, phase_pl, question, count(*) AS respondents, count(*) FILTER (is_wiped) AS wiped,
    count(*) FILTER (is_wiped AND is_started) AS partly_answered,
    coalesce(sum(worth) FILTER (is_wiped), 0) AS points_lost
FROM checklists GROUP BY ALL
