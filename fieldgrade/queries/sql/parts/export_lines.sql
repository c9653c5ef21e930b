-- Each file's lines as lists of cells; the header is record 0.
SELECT file_id, form, landed_at, (number - 1)::INTEGER AS record_no, list_transform(
    regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1),
    lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)) AS cells
FROM (
    SELECT file_id, form, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
    FROM (
        SELECT DISTINCT file_id, form, landed_at,
            regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS lines
        FROM export_files
    )
)
