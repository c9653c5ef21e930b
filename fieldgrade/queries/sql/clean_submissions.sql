SELECT form, row_id, tidy['project'] AS project, tidy['phase_pl'] AS phase_pl,
    tidy['enumerator'] AS enumerator, tidy['resp_sex_pl'] AS resp_sex_pl,
    tidy['assessor_pl'] AS assessor_pl, tidy['primary_resp_name_final'] AS primary_resp_name_final,
    tidy['businessname_final'] AS businessname_final,
    tidy['admin1_final'] AS admin1_final, tidy['admin2_final'] AS admin2_final,
    tidy['admin3_final'] AS admin3_final, tidy['admin4_final'] AS admin4_final,
    if(form = 'farmer', tidy['cms_credit97'], NULL) AS cms_credit97,
    strftime(started_at, '%d/%m/%Y') AS startdate, strftime(ended_at, '%d/%m/%Y') AS enddate,
    tidy['admin3_final'] || ', ' || tidy['admin4_final'] AS location_combine,
    2025 - ofp_bankacct_years::BIGINT AS bankyear
FROM {{consenting}} JOIN {{tidied}} USING (form, row_id) JOIN {{times}} USING (form, row_id)
