-- The outputs of an assessment side by side. Callers put their own rows in place of the two tables.
SELECT form, row_id, duration_survey_avg, duration_enum_avg,
    published.* EXCLUDE (form, row_id)
FROM {{qc_duration}} LEFT JOIN (
    SELECT form, row_id, tidy['primary_resp_name_final'] AS primary_resp_name_final, total_sc_final,
        total_sc_categ, total_sc_avg, total_sc_final_topq, sales_avg, trend_desc AS sales_trend_desc,
        monthscashreserve_topq, shed_size_total, books.label AS pts_bk_how_label,
        bank.label AS ofp_bankacct_label
    FROM {{benchmarked_respondents}}
    JOIN {{tidied}} USING (form, row_id)
    JOIN {{cohort_trend}} USING (form, row_id)
    JOIN {{financial_trends}} USING (form, row_id)
    JOIN {{cash_reserve_benchmarks}} USING (form, row_id)
    JOIN {{land_and_shed_areas}} USING (form, row_id)
    JOIN {{decode_answer_labels}} AS books USING (form, row_id)
    JOIN {{yes_no_labels}} AS bank USING (form, row_id)
    WHERE measure = 'sales' AND books.variable_name = 'pts_bk_how' AND bank.variable_name = 'ofp_bankacct'
) AS published USING (form, row_id)
