SELECT form, row_id, project, phase_pl,
    round_even(nullif(ofp_valuenearestyear, 0) / nullif(sum(heads) OVER cohort, 0) * 10, 0) / 10 AS sales_avg,
    round((coalesce(sum(far_near) OVER cohort, 0) + coalesce(sum(far_mid) OVER cohort, 0) + mid_near) / 3, 3)
        AS total_trend_avg,
    CASE sign(total_trend_avg) WHEN 1 THEN 'Increase' WHEN 0 THEN 'No Change' WHEN -1 THEN 'Decrease'
        ELSE 'Insufficient sales financial data' END AS total_trend_desc
FROM {{consenting}} JOIN {{financial_trends}} USING (form, row_id)
WHERE measure = if(form = 'farmer', 'sales', 'profit')
WINDOW cohort AS (PARTITION BY form, project, phase_pl)
