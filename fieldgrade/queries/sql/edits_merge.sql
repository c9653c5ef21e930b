WITH sound AS (
    SELECT DISTINCT * FROM submission_edits
    WHERE edit_kind = 'set' AND CASE
        WHEN field_name IN ('project', 'phase_pl', 'enumerator') THEN true
        WHEN field_name IN ('consent', 'pts_bk', 'ee_reg') THEN new_value IS NULL
            OR (new_value SIMILAR TO '-?\d+(\.0+)?' AND try_cast(new_value AS INTEGER) IS NOT NULL)
        WHEN field_name = 'ofp_valuenearestyear' THEN new_value IS NULL OR new_value SIMILAR TO '-?\d+(\.\d+)?'
    END
), winners AS (
    SELECT form, submission_key, field_name, count(*) AS edits,
        last(new_value ORDER BY edited_at, edit_id) AS value
    FROM sound GROUP BY ALL
), net AS (
    SELECT form, submission_key, sum(edits) AS edits, map(list(field_name), list([value])) AS changes
    FROM winners GROUP BY ALL
)
SELECT form, submission_key, row_id,
    coalesce(changes['project'], [project])[1] AS project,
    coalesce(changes['phase_pl'], [phase_pl])[1] AS phase_pl,
    coalesce(changes['enumerator'], [enumerator])[1] AS enumerator,
    coalesce(changes['consent']::INTEGER[], [consent])[1] AS consent,
    coalesce(changes['pts_bk']::INTEGER[], [pts_bk])[1] AS pts_bk,
    coalesce(changes['ee_reg']::INTEGER[], [ee_reg])[1] AS ee_reg,
    coalesce(changes['ofp_valuenearestyear']::DOUBLE[], [ofp_valuenearestyear])[1] AS ofp_valuenearestyear,
    coalesce(edits, 0)::BIGINT AS valid_edits
FROM {{newest_versions}}
ANTI JOIN (SELECT * FROM submission_edits WHERE edit_kind = 'delete') USING (form, submission_key)
LEFT JOIN net USING (form, submission_key)
