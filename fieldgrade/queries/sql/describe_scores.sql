SELECT form, project, phase_pl, measure, count(*) AS respondents, avg(score) AS score_mean,
    stddev_samp(score) AS score_std, min(score) AS score_min, quantile_cont(score, 0.25) AS p25,
    quantile_cont(score, 0.5) AS p50, quantile_cont(score, 0.75) AS p75, max(score) AS score_max
FROM {{measured_scores}} GROUP BY ALL
