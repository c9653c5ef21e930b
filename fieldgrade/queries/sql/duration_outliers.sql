SELECT form, row_id, project, phase_pl, enumerator, duration,
    quantile_cont(duration, 0.25) OVER cohort AS q1, quantile_cont(duration, 0.75) OVER cohort AS q3,
    CASE WHEN duration < q1 - 1.5 * (q3 - q1) THEN 'short'
        WHEN duration > q3 + 1.5 * (q3 - q1) THEN 'long' END AS side
FROM {{consenting}} WINDOW cohort AS (PARTITION BY form, project, phase_pl) QUALIFY side IS NOT NULL
