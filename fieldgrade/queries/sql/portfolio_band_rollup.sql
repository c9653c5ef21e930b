SELECT ['phase', 'project', 'client', 'form'][1 + bit_count(grouping(client_pl, project, phase_pl))] AS grain,
    form, client_pl, project, phase_pl, count(*) AS respondents,
    count(*) FILTER (total_sc_categ = 'Red') AS red, count(*) FILTER (total_sc_categ = 'Yellow') AS yellow,
    count(*) FILTER (total_sc_categ = 'Green') AS green,
    count(*) FILTER (total_sc_final < total_sc) AS capped, avg(total_sc_final) AS score_mean
FROM {{respondents}} GROUP BY form, ROLLUP (client_pl, project, phase_pl)
