SELECT * FROM {{consenting}} JOIN {{scores}} USING (form, row_id)
