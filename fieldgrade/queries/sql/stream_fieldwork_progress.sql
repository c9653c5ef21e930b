WITH first_versions AS (
    SELECT * FROM {{interviews}} JOIN {{times}} USING (form, row_id) WHERE form = 'farmer'
    QUALIFY row_number() OVER (PARTITION BY submission_key ORDER BY received_at, row_id) = 1
)
SELECT project, phase_pl, started_at::DATE AS field_date, count(*) AS interviews,
    count(*) FILTER (consent = 0) AS refusals, count(DISTINCT enumerator) AS enumerators,
    count(*) FILTER (received_at > started_at + INTERVAL 72 HOUR) AS late_uploads
FROM first_versions GROUP BY ALL
