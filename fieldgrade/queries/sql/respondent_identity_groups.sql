WITH RECURSIVE phones AS (
    SELECT DISTINCT form, respondent_key,
        regexp_replace(unnest([resp_mobilenum_pl, resp_mobilenum_2_pl]), '[^0-9]', '', 'g') AS phone
    FROM {{consenting}} WHERE respondent_key IS NOT NULL
), links AS (
    SELECT form, a.respondent_key AS reached, b.respondent_key AS further
    FROM phones AS a JOIN phones AS b USING (form, phone)
    WHERE length(phone) >= 7 AND replace(phone, phone[1], '') <> ''
), chains AS (
    SELECT form, respondent_key, respondent_key AS reached FROM phones
    UNION
    SELECT form, respondent_key, further FROM chains JOIN links USING (form, reached)
)
SELECT form, respondent_key, min(reached) AS group_key, count(*) AS group_size FROM chains GROUP BY ALL
