SELECT form, project, phase_pl, enumerator, count(*) AS interviews,
    count(*) FILTER (consent = 0) AS refusals, duration_enum_avg, duration_survey_avg
FROM {{qc_duration}} WHERE enumerator IS NOT NULL GROUP BY ALL
