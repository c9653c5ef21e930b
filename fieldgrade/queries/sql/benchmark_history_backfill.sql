WITH days AS {{run_days}},
members AS (
    SELECT *, [form, project, phase_pl, run_date::VARCHAR] AS peers
    FROM days JOIN {{respondents}} USING (form, project, phase_pl) WHERE received_at <= last_fired_at
)
SELECT form, project, phase_pl, run_date, count(row_id) AS respondents,
    count(row_id) - lag(count(row_id), 1, 0) OVER (PARTITION BY form, project, phase_pl ORDER BY run_date)
        AS new_respondents,
    count(*) FILTER (total_sc_categ = 'Green') AS green, max(total_sc_avg) AS total_sc_avg,
    max(total_sc_median) AS total_sc_median, max(total_sc_final_topq) AS total_sc_final_topq
FROM days LEFT JOIN {{with_benchmarks}} USING (form, project, phase_pl, run_date)
GROUP BY form, project, phase_pl, run_date
