-- Adds the tidied text to the caller's table "untidy", which has a column "raw".
SELECT *, trim(regexp_replace(
    array_to_string(list_transform(
        regexp_extract_all(coalesce(raw, '') || ' ', '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+'),
        lambda run: upper(run[1]) || lower(run[2:])), ''),
    '[\s\p{Z}\x0b\x85]+', ' ', 'g')) AS tidy
FROM untidy
