WITH facts AS (
    SELECT file_id, form, accepted FROM {{export_header_check}}
    UNION ALL BY NAME SELECT file_id, form, record_no, submission_key FROM {{export_ingest}}
    UNION ALL BY NAME SELECT file_id, form, problem FROM {{export_quarantine}}
)
SELECT file_id, form, if(bool_or(accepted), 'loaded', 'rejected') AS status,
    count(record_no) AS records_loaded, count(DISTINCT submission_key) AS submissions,
    count(*) FILTER (problem = 'cell_count') AS records_set_aside,
    count(*) FILTER (problem = 'bad_number') AS bad_cells
FROM facts GROUP BY ALL
