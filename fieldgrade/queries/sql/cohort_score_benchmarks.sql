WITH members AS (
    SELECT form, project, phase_pl, measure, [form, project, phase_pl, measure] AS peers,
        if(measure = 'final', total_sc, score) AS total_sc, score AS total_sc_final
    FROM {{measured_scores}}
)
SELECT DISTINCT form, project, phase_pl, replace(measure, 'final', 'total') AS measure, respondents,
    COLUMNS('^total_sc_(?:final_)?(avg|min|max|median|variance|topq)$') AS "score_\1"
FROM {{with_benchmarks}}
