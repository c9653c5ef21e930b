SELECT form, project, coalesce(baseline_categ, 'Absent') AS from_categ,
    coalesce(endline_categ, 'Absent') AS to_categ, count(*) AS respondents,
    count(*) / sum(count(*)) OVER (PARTITION BY form, project, baseline_categ) AS share_of_from,
    avg(score_change) AS mean_change
FROM {{phase_progress}} WHERE coalesce(baseline_categ, endline_categ) IS NOT NULL
GROUP BY form, project, baseline_categ, endline_categ
