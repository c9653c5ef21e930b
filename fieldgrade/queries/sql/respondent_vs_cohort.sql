WITH categories AS (
    SELECT form, row_id, count(*) FILTER (score >= topq)::INTEGER AS categories_at_topq,
        first(measure ORDER BY score, list_position(['cs', 'pts', 'pp', 'rm', 'ofp'], measure))
            AS weakest_category
    FROM (
        SELECT *, round_even(quantile_cont(round(score * 10), 0.75)
            OVER (PARTITION BY form, project, phase_pl, measure), 0) / 10 AS topq
        FROM {{measured_scores}} WHERE measure <> 'final'
    )
    GROUP BY ALL
)
SELECT form, row_id, project, phase_pl, total_sc_final, total_sc_avg, total_sc_median, total_sc_final_topq,
    rank() OVER (PARTITION BY peers ORDER BY total_sc_final DESC) AS cohort_rank,
    (rank() OVER (PARTITION BY peers ORDER BY total_sc_final) - 1) / respondents AS share_below,
    categories_at_topq, weakest_category
FROM {{benchmarked_respondents}} JOIN categories USING (form, row_id)
