WITH surviving_runs (zone, run_date, instant) AS (VALUES
    ('processed', DATE '2022-12-31', TIMESTAMP '2022-12-31 10:00:00'),
    ('processed', DATE '2023-06-30', TIMESTAMP '2023-06-30 16:00:00'),
    ('realtime', DATE '2023-06-30', TIMESTAMP '2023-06-30 16:00:00')
)
SELECT zone, run_date, submission_key, row_id, project, phase_pl, total_sc_final
FROM {{interviews}} JOIN {{scores}} USING (form, row_id) JOIN surviving_runs ON received_at <= instant
WHERE form = 'farmer'
QUALIFY consent IS DISTINCT FROM 0 AND row_number() OVER (
    PARTITION BY zone, run_date, submission_key ORDER BY received_at DESC, row_id DESC) = 1
