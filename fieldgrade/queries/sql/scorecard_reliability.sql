WITH items AS (
    SELECT form, question, category, coalesce(weighted_points, 0) AS item,
        sum(item) OVER (PARTITION BY form, row_id, category) AS whole
    FROM {{question_points}}
), moments AS (
    SELECT form, question, category, count(*) AS respondents, avg(item) AS item_mean,
        var_samp(item) AS item_variance, nullif(corr(item, whole - item), 'NaN') AS rest_correlation,
        var_samp(whole) AS whole_variance
    FROM items GROUP BY ALL
)
SELECT * EXCLUDE (whole_variance), count(*) OVER scale / (count(*) OVER scale - 1)
    * (1 - sum(item_variance) OVER scale / nullif(whole_variance, 0)) AS category_reliability
FROM moments WINDOW scale AS (PARTITION BY form, category)
