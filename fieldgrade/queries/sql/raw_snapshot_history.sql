SELECT days.*, count(row_id) AS snapshot_rows, count(DISTINCT submission_key) AS submissions,
    count(*) FILTER (consent = 0) AS refusals, max(received_at) AS newest_received_at
FROM {{run_days}} AS days
LEFT JOIN {{interviews}} AS seen ON seen.form = days.form AND seen.project = days.project
    AND seen.phase_pl = days.phase_pl AND received_at <= last_fired_at
GROUP BY ALL
