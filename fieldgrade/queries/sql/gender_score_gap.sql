SELECT form, project, phase_pl, measure, count(woman) AS women, count(man) AS men,
    avg(woman) AS women_mean, avg(man) AS men_mean, avg(woman) - avg(man) AS gap,
    sqrt(var_samp(woman) / count(woman) + var_samp(man) / count(man)) AS gap_std_error
FROM (
    SELECT *, if(tidy['resp_sex_pl'] = 'Female', score, NULL) AS woman,
        if(tidy['resp_sex_pl'] = 'Male', score, NULL) AS man
    FROM {{measured_scores}} JOIN {{tidied}} USING (form, row_id)
)
WHERE coalesce(woman, man) IS NOT NULL GROUP BY ALL
