SELECT row_id, DATE '2025-01-15' AS run_date, mfid_key,
    tidy['primary_resp_name_final'] AS primary_resp_name_final, cs_categ_scw AS cms_categ_scw,
    pts_categ_scw, pp_categ_scw, rm_categ_scw, ofp_categ_scw, total_sc_final
FROM {{respondents}} JOIN {{tidied}} USING (form, row_id)
WHERE form = 'farmer' AND project = 'Velmora Grain Network' AND phase_pl = 'Baseline'
