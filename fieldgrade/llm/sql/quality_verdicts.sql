WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), lines AS (
    SELECT doc_id, source, md5(text) AS content, raw,
           regexp_extract_all(raw, '[^\x20\x09-\x0D]+') AS line_words,
           regexp_replace(lower(array_to_string(line_words, ' ')), '[0-9]+', '0', 'g') AS line
    FROM (SELECT doc_id, source, text, unnest(string_split(text, chr(10))) AS raw FROM texts)
    WHERE regexp_matches(raw, '[^\x20\x09-\x0D]')
), counted_lines AS (
    SELECT *, count(DISTINCT content) OVER (PARTITION BY source, line)
              > greatest(10, least(1000, 0.01 * count(DISTINCT content) OVER (PARTITION BY source)))
              AS boilerplate
    FROM lines
), line_figures AS (
    SELECT doc_id, count(*) - count(DISTINCT raw) AS dup_lines,
           count(*) FILTER (boilerplate) AS lines_removed,
           sum(len(line_words)) FILTER (boilerplate) AS words_removed
    FROM counted_lines GROUP BY doc_id
), repeated_windows AS (
    SELECT doc_id, place.start
    FROM (SELECT doc_id, unnest([{'start': i, 'run': array_to_string(words[i:i + 7], ' ')}
                                 FOR i IN range(1, len(words) - 6)]) AS place FROM texts)
    QUALIFY count(*) OVER (PARTITION BY doc_id, place.run) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT word_number) AS repeat_words
    FROM (SELECT doc_id, unnest(range(start, start + 8)) AS word_number FROM repeated_windows)
    GROUP BY doc_id
), figures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(dup_lines, 0) AS n_dup_lines, coalesce(repeat_words, 0) AS n_repeat_words,
           coalesce(lines_removed, 0) AS n_lines_removed,
           coalesce(words_removed, 0)::BIGINT AS n_words_removed,
           n_words - n_words_removed AS words_left
    FROM texts LEFT JOIN line_figures USING (doc_id) LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
       NOT base_failed AND words_left >= 10 AND 100 * words_left >= 30 * n_words AS kept,
       n_lines_removed, n_words_removed
FROM figures
