SELECT * FROM {{export_ingest}} JOIN (SELECT DISTINCT file_id, landed_at FROM export_files) USING (file_id)
WHERE submission_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY form, submission_key ORDER BY landed_at DESC, file_id DESC, record_no DESC) = 1
