SELECT form, row_id, total_sc, total_sc_final,
    CASE WHEN total_sc <= 66 THEN 'Conditionality check not required'
        WHEN pts_bk = 1 THEN 'Passes conditionality check'
        WHEN pts_bk = 0 THEN failure || 'does not do bookkeeping' END AS cc_bk,
    CASE WHEN total_sc <= 66 THEN 'Conditionality check not required'
        WHEN ee_reg = 1 THEN 'Passes conditionality check'
        WHEN ee_reg = 0 THEN failure || 'not officially registred' END AS cc_reg,
    if(total_sc <= 33, 'Basic', if(total_sc <= 66, 'Moderate', 'Top')) || ' Performance' AS score_band,
    if(total_sc <= 33, 'Bottom', if(total_sc <= 66, 'Middle', 'Top')) || ' 1/3' AS score_third,
    if(total_sc_final <= 100 / 3, 'Basic', if(total_sc_final >= 200 / 3, 'Top', 'Moderate'))
        || ' Performance' AS total_sc_grouping,
    CASE total_sc_categ
        WHEN 'Red' THEN 'Very immature, needs basic systems and mgmt practices'
        WHEN 'Yellow' THEN 'Average application of mgmt systems and practices, can improve operational and financial performance'
        ELSE 'Top performer, areas for improvement' END AS total_sc_desc
FROM (SELECT *, 'FAILS conditionality check - cannot score above 66 because ' AS failure FROM {{respondents}})
