-- The reporting zone is seven hours ahead of UTC all year.
SELECT form, project, phase_pl, (fired_at + INTERVAL 7 HOUR)::DATE AS run_date,
    count(DISTINCT tick_id) AS runs, max(fired_at) AS last_fired_at
FROM refresh_ticks GROUP BY ALL
