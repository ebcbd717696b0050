-- Where the base license phrases stand in each document.
WITH texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, words, [
        CASE WHEN words[n:n + 1] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[n:n + 2] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[n:n + 2] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR n IN range(1, len(words) + 1)] AS labels
    FROM texts
), placed AS (
    SELECT *, [n - 1 FOR n IN range(1, len(words) + 1) IF labels[n] IS NOT NULL] AS places
    FROM labelled
)
SELECT doc_id, len(words) AS n_words, len(places) AS n_base,
       list_min(places) AS first_word, list_max(places) AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
