WITH sheets AS (
    SELECT 'farmer' AS form, original_name AS variable_name, value AS code, label AS wording,
        list_position(['yesno_label', 'yesno99_label'], choice_labels) AS list
    FROM farmer_codebook
    UNION ALL
    SELECT 'retailer', name, value, label, list_position(['yesno', 'yesno99'], choice_list)
    FROM retailer_codebook
)
SELECT form, variable_name, code,
    CASE max(max(list)) OVER (PARTITION BY form, variable_name)
        WHEN 2 THEN 'yesno99' WHEN 1 THEN 'yesno' ELSE 'lookup' END AS kind,
    if(count(DISTINCT wording) = 1, max(wording), NULL) AS label,
    count(*) AS source_rows, count(DISTINCT wording) > 1 AS rejected
FROM sheets WHERE variable_name IS NOT NULL GROUP BY form, variable_name, code
