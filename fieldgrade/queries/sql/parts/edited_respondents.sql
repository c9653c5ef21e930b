WITH edited AS {{edits_merge}},
answers AS (
    SELECT * FROM {{submitted_answers}} WHERE name NOT IN ('pts_bk', 'ee_reg')
    UNION ALL SELECT form, row_id, 'pts_bk', pts_bk::VARCHAR FROM edited
    UNION ALL SELECT form, row_id, 'ee_reg', ee_reg::VARCHAR FROM edited
)
SELECT * FROM edited JOIN {{scores_of_answers}} USING (form, row_id) WHERE consent IS DISTINCT FROM 0
