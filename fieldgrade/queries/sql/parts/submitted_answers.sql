-- One row per non-null cell, as text.
UNPIVOT (SELECT form, row_id, COLUMNS(* EXCLUDE (form, row_id))::VARCHAR FROM {{interviews}})
ON COLUMNS(* EXCLUDE (form, row_id)) INTO NAME name VALUE value
