WITH means AS (
    SELECT *, avg(duration) OVER (PARTITION BY form, project, phase_pl) AS of_cohort,
        avg(duration) FILTER (enumerator IS NOT NULL)
            OVER (PARTITION BY form, project, phase_pl, enumerator) AS of_enumerator
    FROM {{interviews}}
)
SELECT form, row_id, project, phase_pl, enumerator, respondent_key, consent, primary_resp_name_final,
    businessname_final, duration,
    strftime(TIMESTAMP '2000-01-01' + to_seconds(floor(of_cohort)), '%H:%M:%S') AS duration_survey_avg,
    strftime(TIMESTAMP '2000-01-01' + to_seconds(floor(of_enumerator)), '%H:%M:%S') AS duration_enum_avg
FROM means
