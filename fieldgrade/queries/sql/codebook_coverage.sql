WITH given AS (
    SELECT form, variable_name, code, count(*) AS answers, count(DISTINCT project) AS projects
    FROM {{decode_answer_labels}} JOIN {{consenting}} USING (form, row_id) GROUP BY ALL
), listed AS (
    SELECT * FROM {{codebook_load}} SEMI JOIN {{labelled_variables}} USING (form, variable_name)
    WHERE kind = 'lookup'
)
SELECT form, variable_name, code, coalesce(answers, 0) AS answers, coalesce(projects, 0) AS projects,
    CASE WHEN kind IS NULL THEN 'unlisted' WHEN rejected THEN 'conflict' WHEN label IS NULL THEN 'no_label'
        WHEN given.answers IS NULL THEN 'unused' ELSE 'ok' END AS status
FROM given FULL JOIN listed USING (form, variable_name, code) WHERE code IS NOT NULL
