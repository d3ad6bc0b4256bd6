-- The counts and the base verdict; the likelihood ratio is not part of this statement.
-- uses: document_words
WITH starts AS (
    SELECT doc_id, words, unnest(generate_series(1, len(words) - 7)) AS start FROM document_words
), repeated AS (
    SELECT doc_id, start FROM starts
    QUALIFY count(*) OVER (
        PARTITION BY doc_id, array_to_string(list_slice(words, start, start + 7), ' ')) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_covered
    FROM (SELECT doc_id, unnest(generate_series(start, start + 7)) AS word FROM repeated)
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_surplus
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM document_words)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(n_surplus, 0) AS n_dup_lines, coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM document_words LEFT JOIN covered USING (doc_id) LEFT JOIN lines USING (doc_id)
