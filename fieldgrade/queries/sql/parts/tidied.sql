WITH untidy AS (
    SELECT form, row_id, name, raw FROM {{interviews}}
    UNPIVOT INCLUDE NULLS (raw FOR name IN (
        project, phase_pl, enumerator, resp_sex_pl, assessor_pl, primary_resp_name_final,
        businessname_final, admin1_final, admin2_final, admin3_final, admin4_final, cms_credit97))
)
SELECT form, row_id, map(list(name), list(tidy)) AS tidy FROM {{title_case}} GROUP BY ALL
