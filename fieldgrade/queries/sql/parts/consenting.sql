SELECT * FROM {{interviews}} WHERE consent IS DISTINCT FROM 0
