SELECT form, row_id, project, phase_pl,
    row_number() OVER (PARTITION BY form, project, phase_pl ORDER BY row_id) AS interview_no,
    submission_key, respondent_key, submissiondate, deviceid, formdef_version,
    location_latitude, location_longitude
FROM {{consenting}}
