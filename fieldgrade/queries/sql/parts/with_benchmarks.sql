-- Adds benchmarks to the caller's table "members": peers, total_sc, total_sc_final.
SELECT * EXCLUDE (tenths), count(*) OVER cohort AS respondents,
    round_even(sum(tenths) OVER cohort / (10 * respondents), 0) AS total_sc_avg,
    round_even(min(tenths) OVER cohort / 10, 0) AS total_sc_min,
    round_even(max(tenths) OVER cohort / 10, 0) AS total_sc_max,
    round_even(median(tenths) OVER cohort / 10, 0) AS total_sc_median,
    if(respondents = 1, 0, round_even(
        (respondents * sum(tenths * tenths) OVER cohort - sum(tenths) OVER cohort * sum(tenths) OVER cohort)
        / (100 * respondents * (respondents - 1)), 0)) AS total_sc_variance,
    round_even(quantile_cont(round(total_sc_final * 10), 0.75) OVER cohort, 0) / 10 AS total_sc_final_topq
FROM (SELECT *, round(total_sc * 10)::BIGINT AS tenths FROM members)
WINDOW cohort AS (PARTITION BY peers)
