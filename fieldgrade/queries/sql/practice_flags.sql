WITH ledgers AS (
    SELECT form, row_id, sum(try_cast(value AS DOUBLE)) AS ledgers
    FROM {{submitted_answers}} JOIN scorecard_rules USING (form)
    WHERE question = 'pts_ledger' AND name = input_column GROUP BY ALL
)
SELECT form, row_id,
    if(list_sum([app_acct, app_tracing, app_inv, app_cpayment, app_fpayment, app_gps,
        app_onlineaccess, app_ict_s, app_ict_c]) >= 1, 1, 0) AS tdiapps_yesno,
    if(tdiapps_yesno = 1, 'Yes', 'No') AS tdiapps_yesno_label,
    if(ledgers >= 1, 1, 0) AS pts_ledger_yesno,
    if(pts_ledger_yesno = 1, 'Yes', 'No') AS pts_ledger_yesno_label,
    if(pts_inventory IS NULL, 'N/A', 'Yes') AS pts_inventory_yesno,
    if(pts_ledger_update <= 100, 'Yes', 'N/A') AS pts_ledger_update_yesno,
    if(points >= 1, 'Yes', 'No') AS pts_records,
    CASE pp_goals WHEN 1 THEN 'Yes' WHEN 0 THEN 'No' ELSE 'N/A' END AS pp_goal_label
FROM {{consenting}} JOIN {{question_points}} USING (form, row_id) LEFT JOIN ledgers USING (form, row_id)
WHERE question = 'pts_records'
