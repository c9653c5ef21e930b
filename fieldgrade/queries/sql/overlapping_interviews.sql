WITH held AS (
    SELECT form, row_id, project, tidy['enumerator'] AS enumerator, started_at, ended_at
    FROM {{newest_versions}} JOIN {{tidied}} USING (form, row_id) JOIN {{times}} USING (form, row_id)
    WHERE ended_at > started_at AND tidy['enumerator'] <> ''
)
SELECT a.*, count(*) AS overlap_count,
    max(date_diff('second', greatest(a.started_at, b.started_at), least(a.ended_at, b.ended_at)))
        AS longest_overlap_seconds
FROM held AS a JOIN held AS b
    ON a.form = b.form AND a.project IS NOT DISTINCT FROM b.project AND a.enumerator = b.enumerator
WHERE a.row_id <> b.row_id AND a.started_at < b.ended_at AND b.started_at < a.ended_at
GROUP BY ALL
