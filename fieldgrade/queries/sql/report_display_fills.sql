WITH labels AS (
    SELECT form, row_id, map(list(variable_name), list(label)) AS labels
    FROM {{decode_answer_labels}} GROUP BY ALL
)
SELECT row_id,
    coalesce(pts_ledger_update, 10000)::DOUBLE AS pts_ledger_update,
    coalesce(ofp_borrowed_issues, 10000)::DOUBLE AS ofp_borrowed_issues,
    coalesce(COLUMNS('^(pts_fs_audit|cms_credit_1|cms_inputcredit_1)$'), 10000)::DOUBLE AS "\1",
    coalesce(COLUMNS('^(app_acct|cms_manager|ofp_cash_amnt)$'), 0)::DOUBLE AS "\1",
    land_ag_um::DOUBLE AS land_ag_um, pp_goals::DOUBLE AS pp_goals,
    coalesce(open_notes, 'N/A') AS open_notes, coalesce(mfid_key, 'N/A') AS mfid_key,
    coalesce(ofp_current_fin, 'N/A') AS ofp_current_fin,
    coalesce(labels['ofp_borrowed_issues'], 'N/A') AS ofp_borrowed_issues_label,
    labels['pts_ledger_update'] AS pts_ledger_update_label,
    tidy['businessname_final'] AS businessname_final,
    coalesce(printf('%.1f', if(per_head = 0, 0, per_head)), 'N/A') AS sales_per_nfarmer
FROM {{consenting}}
JOIN labels USING (form, row_id)
JOIN {{tidied}} USING (form, row_id)
JOIN {{financial_trends}} USING (form, row_id)
WHERE form = 'farmer' AND measure = 'sales'
