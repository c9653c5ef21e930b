WITH records AS (
    SELECT file_id, record_no, form, map(list(name), list(value)) AS cell,
        sum(try_cast(value AS DOUBLE)) FILTER (name SIMILAR TO 'shed_size_\d+') AS shed_size_sum
    FROM {{export_cells}} GROUP BY ALL
)
SELECT file_id, record_no, form, cell['submission_key'] AS submission_key,
    cell[if(form = 'farmer', 'mfid_key', 'rtid_key')] AS respondent_key,
    cell['project'] AS project, cell['phase_pl'] AS phase_pl, cell['consent']::INTEGER AS consent,
    cell['enumerator'] AS enumerator, cell['starttime'] AS starttime, cell['duration']::BIGINT AS duration,
    cell['location_latitude']::DOUBLE AS location_latitude, cell['pts_bk']::INTEGER AS pts_bk,
    cell['pp_goals']::INTEGER AS pp_goals, cell['ofp_current_fin'] AS ofp_current_fin,
    cell['ofp_valuenearestyear']::DOUBLE AS ofp_valuenearestyear, shed_size_sum,
    cell['open_notes'] AS open_notes
FROM records
