SELECT form, row_id, check_name, project, enumerator
FROM (
    SELECT *, unnest([
        if(greatest(cms_loyals, cms_loyalp, cs_loyal) > heads, 'loyal_above_heads', NULL),
        if(cms_loyals_women > cms_loyals OR cms_loyalp_women > cms_loyalp OR cs_loyal_women > cs_loyal,
            'women_above_loyal', NULL),
        if(heads = 0, 'zero_heads', NULL),
        if(cms_empl_unpaid_men > cms_empl_men OR cms_empl_unpaid_women > cms_empl_women
            OR cs_empl_unpaid_men > cs_empl_men OR cs_empl_unpaid_women > cs_empl_women,
            'unpaid_above_staff', NULL),
        if(pp_goals = 0 AND 1 IN (pp_ap, pp_written, pp_ap_budget), 'plan_without_goals', NULL),
        if(shed_num_count > 6, 'sheds_not_exported', NULL),
        if(ofp_valuenearestyear_refused = 99 AND ofp_valuenearestyear <> 0, 'refused_but_given', NULL),
        if(duration < 0, 'negative_duration', NULL),
        if(project || phase_pl || respondent_key IS NULL, 'missing_identity', NULL),
        if(started_at IS NULL OR ended_at IS NULL, 'unreadable_time', NULL)
    ]) AS check_name
    FROM {{consenting}} JOIN {{times}} USING (form, row_id)
)
WHERE check_name IS NOT NULL
