SELECT row_id, scored.project, scored.phase_pl, DATE '2025-01-15' AS run_date,
    coalesce(rtid_key, 'N/A') AS rtid_key, tidy['primary_resp_name_final'] AS primary_resp_name_final,
    if(pp_goals = 0, 0, pp_ap)::DOUBLE AS pp_ap, if(pp_goals = 0, 0, pp_written)::DOUBLE AS pp_written,
    cs_categ_scw, pts_categ_scw, pp_categ_scw, rm_categ_scw AS rmee_categ_scw, ofp_categ_scw,
    total_sc_final, total_sc_categ, total_sc_avg, total_sc_final_topq,
    total_trend_avg AS total_profit_trend_avg, trend_desc AS sales_trend_desc, label AS ofp_bankacct_label
FROM {{benchmarked_respondents}} AS scored
JOIN {{tidied}} USING (form, row_id)
JOIN {{cohort_trend}} USING (form, row_id)
JOIN {{financial_trends}} USING (form, row_id)
JOIN {{yes_no_labels}} USING (form, row_id)
WHERE form = 'retailer' AND measure = 'sales' AND variable_name = 'ofp_bankacct'
