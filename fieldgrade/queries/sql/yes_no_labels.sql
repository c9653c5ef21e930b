WITH variables AS (
    SELECT *, variable_name AS name,
        variable_name IN ('pts_ledger', 'rm_insurance', 'cms_manager', 'cs_manager')
            OR [form, variable_name] IN (SELECT [form, input_column] FROM scorecard_rules WHERE fill_zero)
            AS blank_is_no
    FROM {{labelled_variables}} WHERE kind <> 'lookup'
)
SELECT form, row_id, variable_name,
    CASE WHEN form = 'retailer' AND name IN ('pp_ap', 'pp_written') AND pp_goals = 0 THEN 0
        WHEN value IS NULL AND blank_is_no THEN 0 ELSE try_cast(value AS DOUBLE) END AS code,
    CASE WHEN code = 1 THEN 'Yes' WHEN code = 0 THEN 'No'
        WHEN code = 99 AND kind = 'yesno99' THEN if(
            form = 'retailer' AND name IN ('ofp_acct', 'ofp_bankacct', 'ofp_borrowed'),
            'Do not know', 'I don''t know')
        ELSE 'N/A' END AS label
FROM {{consenting}} JOIN variables USING (form) LEFT JOIN {{submitted_answers}} USING (form, row_id, name)
