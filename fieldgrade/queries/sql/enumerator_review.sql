WITH sheets AS (
    SELECT form, project, phase_pl, tidy['enumerator'] AS enumerator, consent,
        if(consent = 0, NULL, duration) AS duration, if(consent = 0, NULL, total_sc_final) AS score
    FROM {{newest_versions}} JOIN {{scores}} USING (form, row_id) JOIN {{tidied}} USING (form, row_id)
)
SELECT form, project, phase_pl, enumerator, count(*) AS interviews,
    count(*) FILTER (consent = 0) AS refusals, count(*) FILTER (consent IS NULL) AS consent_missing,
    refusals / interviews AS refusal_rate, median(duration) AS median_duration, avg(score) AS score_mean,
    sum(sum(score)) OVER colleagues / nullif(sum(count(score)) OVER colleagues, 0) AS others_score_mean
FROM sheets GROUP BY form, project, phase_pl, enumerator
WINDOW colleagues AS (PARTITION BY form, project, phase_pl
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
