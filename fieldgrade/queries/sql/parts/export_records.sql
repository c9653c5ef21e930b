SELECT lines.*, header, len(cells) = len(header) AS well_formed
FROM {{export_lines}} AS lines
JOIN {{export_headers}} USING (file_id)
JOIN {{export_header_check}} USING (file_id)
WHERE record_no > 0 AND accepted
