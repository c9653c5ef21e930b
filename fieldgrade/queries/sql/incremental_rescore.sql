WITH edited AS {{edits_merge}},
members AS (
    SELECT *, [form, project, phase_pl, stage] AS peers FROM (
        SELECT form, project, phase_pl, total_sc, total_sc_final, 'before' AS stage FROM {{current_respondents}}
        UNION ALL
        SELECT form, project, phase_pl, total_sc, total_sc_final, 'after' FROM {{edited_respondents}}
    )
), facts AS (
    SELECT form, was.project, was.phase_pl, valid_edits IS DISTINCT FROM 0 AS is_edited
    FROM {{newest_versions}} AS was LEFT JOIN edited USING (form, submission_key)
    UNION ALL BY NAME SELECT form, project, phase_pl, valid_edits > 0 AS is_edited FROM edited
    UNION ALL BY NAME SELECT * FROM {{with_benchmarks}}
)
SELECT form, project, phase_pl, bool_or(is_edited) AS touched,
    count(*) FILTER (stage = 'before') AS respondents_before,
    count(*) FILTER (stage = 'after') AS respondents_after,
    max(total_sc_avg) FILTER (stage = 'before') AS total_sc_avg_before,
    max(total_sc_avg) FILTER (stage = 'after') AS total_sc_avg_after,
    max(total_sc_final_topq) FILTER (stage = 'before') AS topq_before,
    max(total_sc_final_topq) FILTER (stage = 'after') AS topq_after
FROM facts GROUP BY ALL
