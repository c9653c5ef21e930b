SELECT form, row_id, max(moment) FILTER (name = 'starttime') AS started_at,
    max(moment) FILTER (name = 'endtime') AS ended_at
FROM (
    SELECT form, row_id, name,
        CASE WHEN regexp_full_match(raw, '(?i)[a-z]{3} \d\d?, \d{4} \d\d?:\d\d:\d\d [ap]m')
            THEN try_strptime(raw, '%b %d, %Y %I:%M:%S %p') END AS moment
    FROM {{interviews}} UNPIVOT INCLUDE NULLS (raw FOR name IN (starttime, endtime))
)
GROUP BY ALL
