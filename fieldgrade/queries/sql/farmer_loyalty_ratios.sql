WITH tenths AS (
    SELECT *, round_even(cms_loyalp / nullif(cms_network, 0) * 100 * 10, 0) AS inputs,
        round_even(cms_loyals / nullif(cms_network, 0) * 100 * 10, 0) AS product
    FROM farmer_submissions WHERE consent IS DISTINCT FROM 0
)
SELECT row_id, project, phase_pl,
    inputs / 10 AS total_rtloyal_network_inputs,
    round_even(cms_loyalp_women / nullif(cms_loyalp, 0) * 100 * 10, 0) / 10 AS female_rtloyal_network_inputs,
    round_even(cms_loyalp_men / nullif(cms_loyalp, 0) * 100 * 10, 0) / 10 AS male_rtloyal_network_inputs,
    product / 10 AS total_rtloyal_network_product,
    round_even(cms_loyals_women / nullif(cms_loyals, 0) * 100 * 10, 0) / 10 AS female_rtloyal_network_product,
    round_even(cms_loyals_men / nullif(cms_loyals, 0) * 100 * 10, 0) / 10 AS male_rtloyal_network_product,
    avg(inputs) OVER cohort / 10 AS total_rtloyal_network_inputs_avg,
    round_even(quantile_cont(inputs, 0.75) OVER cohort, 0) / 10 AS total_rtloyal_network_inputs_topq,
    avg(product) OVER cohort / 10 AS total_rtloyal_network_product_avg,
    round_even(quantile_cont(product, 0.75) OVER cohort, 0) / 10 AS total_rtloyal_network_product_topq
FROM tenths WINDOW cohort AS (PARTITION BY project, phase_pl)
