SELECT form, row_id, project, phase_pl, total_sc,
    unnest(['cs', 'pts', 'pp', 'rm', 'ofp', 'final']) AS measure,
    unnest([cs_categ_scw, pts_categ_scw, pp_categ_scw, rm_categ_scw, ofp_categ_scw, total_sc_final]) AS score
FROM {{respondents}}
