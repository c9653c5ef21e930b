WITH versions AS (
    SELECT form, submission_key, received_at AS version_at, NULL::BIGINT AS file_id,
        project, phase_pl, consent, pts_bk, ofp_valuenearestyear
    FROM {{newest_versions}}
    UNION ALL
    SELECT form, submission_key, landed_at, file_id, project, phase_pl, consent, pts_bk, ofp_valuenearestyear
    FROM {{newest_exported}}
)
SELECT form, submission_key,
    CASE WHEN file_id IS NULL THEN 'kept' WHEN count(*) OVER interview = 1 THEN 'inserted'
        ELSE 'updated' END AS outcome,
    * EXCLUDE (form, submission_key)
FROM versions WINDOW interview AS (PARTITION BY form, submission_key)
QUALIFY row_number() OVER (interview ORDER BY version_at DESC, file_id NULLS FIRST) = 1
