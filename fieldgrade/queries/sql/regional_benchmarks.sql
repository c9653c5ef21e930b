WITH placed AS (
    SELECT * REPLACE (tidy['admin1_final'] AS admin1_final, tidy['admin2_final'] AS admin2_final),
        avg(total_sc_final) OVER (PARTITION BY form, phase_pl, country_pl) AS of_country
    FROM {{respondents}} JOIN {{tidied}} USING (form, row_id)
)
SELECT form, phase_pl, country_pl, admin1_final, admin2_final, count(*) AS respondents,
    count(DISTINCT project) AS projects, avg(total_sc_final) AS score_mean,
    median(total_sc_final) AS score_median, quantile_cont(total_sc_final, 0.75) AS score_p75,
    count(*) FILTER (total_sc_categ = 'Green') / count(*) AS green_share, max(of_country) AS country_mean
FROM placed GROUP BY ALL
