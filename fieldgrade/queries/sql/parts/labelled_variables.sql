SELECT DISTINCT book.form, variable_name, kind
FROM {{codebook_load}} AS book
JOIN {{form_columns}} AS declared ON declared.form = book.form AND name = variable_name
WHERE column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
