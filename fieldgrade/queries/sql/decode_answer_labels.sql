WITH coded AS (
    SELECT form, row_id, variable_name, try_cast(value AS DOUBLE) AS code
    FROM {{consenting}}
    JOIN (SELECT *, variable_name AS name FROM {{labelled_variables}} WHERE kind = 'lookup') USING (form)
    LEFT JOIN {{submitted_answers}} USING (form, row_id, name)
)
SELECT coded.*, label, coalesce(coded.code, CASE
    WHEN coded.variable_name SIMILAR TO 'land_(comm|ag)_um|ofp_profit_loss_.*year' THEN NULL
    WHEN coded.form = 'retailer' AND coded.variable_name IN ('ofp_asset_shed', 'pts_bk_how') THEN NULL
    ELSE 10000 END) AS report_code
FROM coded LEFT JOIN {{codebook_load}} AS book ON book.form = coded.form
    AND book.variable_name = coded.variable_name AND book.code IS NOT DISTINCT FROM coded.code
