WITH tenths AS (
    SELECT *, round_even(cs_loyal / nullif(cs_customer, 0) * 10, 0) AS loyal
    FROM retailer_submissions WHERE consent IS DISTINCT FROM 0
)
SELECT row_id, project, phase_pl, loyal / 10 AS loyal_customer_ratio,
    round_even(cs_loyal_women / nullif(cs_loyal, 0) * 100 * 10, 0) / 10 AS loyal_female_customer_ratio,
    round_even((cs_loyal - cs_loyal_women) / nullif(cs_loyal, 0) * 100 * 10, 0) / 10 AS loyal_male_customer_ratio,
    avg(loyal) OVER cohort / 10 AS loyal_customer_avg,
    round_even(quantile_cont(loyal, 0.75) OVER cohort, 0) / 10 AS loyal_customer_topq
FROM tenths WINDOW cohort AS (PARTITION BY project, phase_pl)
