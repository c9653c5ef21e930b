WITH ranked AS (
    SELECT *, count(heads) OVER cohort AS n,
        row_number() OVER (cohort ORDER BY heads NULLS LAST, row_id) AS place
    FROM {{respondents}} WINDOW cohort AS (PARTITION BY form, project, phase_pl)
)
SELECT form, project, phase_pl,
    CASE WHEN heads IS NULL THEN 0 WHEN 3 * (place - 1) <= n - 1 THEN 1
        WHEN 3 * (place - 1) <= 2 * (n - 1) THEN 2 ELSE 3 END AS size_band,
    count(*) AS respondents, min(heads) AS min_heads, max(heads) AS max_heads,
    avg(total_sc_final) AS score_mean, quantile_cont(total_sc_final, 0.75) AS score_p75
FROM ranked GROUP BY ALL
