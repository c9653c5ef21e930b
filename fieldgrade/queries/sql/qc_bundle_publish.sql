SELECT form, row_id, raw.project, raw.phase_pl, DATE '2025-01-15' AS run_date, raw.enumerator,
    raw.respondent_key, raw.consent, raw.primary_resp_name_final, raw.businessname_final, open_notes,
    raw.duration, duration_survey_avg, duration_enum_avg, COLUMNS('^(rate_resp|enum)_')
FROM {{interviews}} AS raw JOIN {{qc_duration}} USING (form, row_id)
