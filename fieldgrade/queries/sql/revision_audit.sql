WITH revisions AS (
    SELECT form, row_id, submission_key, lag(row_id) OVER versions AS previous_row_id,
        if(consent = 0, NULL, total_sc_final) AS score_after, lag(score_after) OVER versions AS score_before
    FROM {{interviews}} JOIN {{scores}} USING (form, row_id)
    WINDOW versions AS (PARTITION BY form, submission_key ORDER BY received_at, row_id)
),
answers AS {{submitted_answers}},
compared AS (
    SELECT revisions.*, name, column_type = 'VARCHAR' AS is_text, earlier.value AS was, later.value AS now
    FROM revisions JOIN {{form_columns}} USING (form)
    LEFT JOIN answers AS later USING (form, row_id, name)
    LEFT JOIN (SELECT * RENAME (row_id AS previous_row_id) FROM answers) AS earlier
        USING (form, previous_row_id, name)
    WHERE previous_row_id IS NOT NULL AND name NOT IN ('row_id', 'received_at')
)
SELECT form, row_id, name AS column_name, submission_key, previous_row_id,
    if(is_text, NULL, was)::DOUBLE AS old_number, if(is_text, NULL, now)::DOUBLE AS new_number,
    if(is_text, was, NULL) AS old_text, if(is_text, now, NULL) AS new_text, score_before, score_after
FROM compared WHERE old_number IS DISTINCT FROM new_number OR old_text IS DISTINCT FROM new_text
