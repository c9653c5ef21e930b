SELECT * FROM {{interviews}}
QUALIFY row_number() OVER (PARTITION BY form, submission_key ORDER BY received_at DESC, row_id DESC) = 1
