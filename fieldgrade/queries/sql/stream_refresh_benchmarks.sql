WITH members AS (SELECT *, [project, phase_pl] AS peers FROM {{current_respondents}} WHERE form = 'retailer')
SELECT project, phase_pl, respondents, count(*) FILTER (total_sc_categ = 'Red') AS red,
    count(*) FILTER (total_sc_categ = 'Yellow') AS yellow, count(*) FILTER (total_sc_categ = 'Green') AS green,
    total_sc_avg, total_sc_min, total_sc_max, total_sc_median, total_sc_variance, total_sc_final_topq
FROM {{with_benchmarks}} GROUP BY ALL
