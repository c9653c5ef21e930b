WITH reserves AS (
    SELECT *, round_even(coalesce(ofp_cash_amnt, 0) / nullif(ofp_monthlyexp, 0) * 10, 0) AS tenths,
        if(form = 'retailer', 0, NULL) AS fallback
    FROM {{consenting}}
)
SELECT form, row_id, project, phase_pl, coalesce(tenths / 10, 0) AS monthscashreserve,
    coalesce(round_even(avg(tenths) OVER cohort, 0) / 10, fallback) AS monthscashreserve_avg,
    coalesce(round_even(quantile_cont(tenths, 0.75) OVER cohort / 10, 0), fallback) AS monthscashreserve_topq
FROM reserves WINDOW cohort AS (PARTITION BY form, project, phase_pl)
