WITH placed AS (
    SELECT form, row_id, project, phase_pl, enumerator, respondent_key,
        radians(location_latitude) AS north, radians(location_longitude) AS east
    FROM {{newest_versions}}
    WHERE consent IS DISTINCT FROM 0 AND abs(location_latitude) <= 90 AND abs(location_longitude) <= 180
        AND NOT (location_latitude = 0 AND location_longitude = 0)
), pairs AS (
    SELECT a.*, a.enumerator = b.enumerator AS by_same, 2 * 6371000 * asin(least(1, sqrt(
        sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
    ))) AS metres
    FROM placed AS a JOIN placed AS b ON a.form = b.form AND a.respondent_key <> b.respondent_key
        AND a.project IS NOT DISTINCT FROM b.project AND a.phase_pl IS NOT DISTINCT FROM b.phase_pl
)
SELECT form, row_id, project, phase_pl, enumerator, count(*) AS neighbours,
    count(*) FILTER (by_same) AS same_enumerator, min(metres) AS nearest_metres
FROM pairs WHERE metres <= 30 GROUP BY ALL
