WITH staff AS (
    SELECT form, row_id,
        coalesce(cms_empl_men, cs_empl_men)::BIGINT AS men,
        coalesce(cms_empl_women, cs_empl_women)::BIGINT AS women,
        coalesce(cms_empl_unpaid_men, cs_empl_unpaid_men, 0) AS unpaid_men,
        coalesce(cms_empl_unpaid_women, cs_empl_unpaid_women, 0) AS unpaid_women,
        coalesce(cms_manager_men, cs_manager_men, 0) AS manager_men,
        coalesce(cms_manager_women, cs_manager_women, 0) AS manager_women
    FROM {{consenting}}
)
SELECT form, row_id, men - unpaid_men AS empl_paid_men, women - unpaid_women AS empl_paid_women,
    if(empl_paid_men = 0 AND empl_paid_women = 0, 1, 0) AS empl_paid_condition,
    repeat('Not available', empl_paid_condition) AS empl_paid_condition_label,
    if(men = 0 AND women = 0, 1, 0) AS empl_condition,
    repeat('Not available', empl_condition) AS empl_condition_label,
    if(unpaid_men = 0 AND unpaid_women = 0, 1, 0) AS empl_unpaid_condition,
    repeat('Not available', empl_unpaid_condition) AS empl_unpaid_condition_label,
    if(manager_men = 0 AND manager_women = 0, 1, 0) AS manager_condition,
    repeat('Not available', manager_condition) AS manager_condition_label
FROM staff
