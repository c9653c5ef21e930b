WITH sheets AS (
    SELECT form, row_id, string_agg(name || '=' || value, ',' ORDER BY name) AS sheet
    FROM {{submitted_answers}} SEMI JOIN (
        SELECT form, input_column AS name FROM scorecard_rules WHERE rule_kind IN ('choice', 'checklist')
    ) USING (form, name)
    GROUP BY ALL
)
SELECT form, min(row_id) AS first_row_id, project, phase_pl, tidy['enumerator'] AS enumerator,
    count(*) AS interviews, count(DISTINCT respondent_key) AS respondents, avg(duration) AS mean_duration
FROM {{newest_versions}} JOIN sheets USING (form, row_id) JOIN {{tidied}} USING (form, row_id)
WHERE consent IS DISTINCT FROM 0 AND tidy['enumerator'] <> ''
GROUP BY form, project, phase_pl, tidy['enumerator'], sheet HAVING respondents > 1
