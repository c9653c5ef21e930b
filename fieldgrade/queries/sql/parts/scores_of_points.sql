-- Scores for the caller's tables "answers" and "question_scores"; the latter may hold variants.
WITH categories AS (
    SELECT form, row_id, variant, category, round_even(list_reduce(
        list(coalesce(earned * question_weight, 0) ORDER BY position),
        lambda so_far, term: so_far + term) * category_weight * 10, 0) AS tenths
    FROM question_scores GROUP BY form, row_id, variant, category, category_weight
), gates AS (
    SELECT DISTINCT form, row_id, true AS failed FROM answers
    WHERE name IN ('pts_bk', 'ee_reg') AND try_cast(value AS DOUBLE) = 0
)
SELECT form, row_id, variant,
    max(tenths) FILTER (category = 'cs') / 10 AS cs_categ_scw,
    max(tenths) FILTER (category = 'pts') / 10 AS pts_categ_scw,
    max(tenths) FILTER (category = 'pp') / 10 AS pp_categ_scw,
    max(tenths) FILTER (category = 'rm') / 10 AS rm_categ_scw,
    max(tenths) FILTER (category = 'ofp') / 10 AS ofp_categ_scw,
    sum(tenths) / 10 AS total_sc,
    if(bool_or(failed) AND total_sc > 66, 66, total_sc) AS total_sc_final,
    CASE WHEN total_sc_final <= 33 THEN 'Red' WHEN total_sc_final <= 66 THEN 'Yellow'
        ELSE 'Green' END AS total_sc_categ
FROM categories LEFT JOIN gates USING (form, row_id)
GROUP BY form, row_id, variant
