-- The basic counts of each document, and whether they alone reject it.
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT row_no, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS phrase
    FROM texts
), repeated AS (
    SELECT row_no, place FROM phrases QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1
), covered AS (
    SELECT row_no, count(DISTINCT word_no) AS n
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS word_no FROM repeated)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
