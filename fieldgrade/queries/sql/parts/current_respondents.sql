SELECT * FROM {{newest_versions}} JOIN {{scores}} USING (form, row_id) WHERE consent IS DISTINCT FROM 0
