-- Documents grouped by links of 90% Jaccard similarity on three-word shingles.
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[n:n + 2], ' ')
        FOR n IN range(1, greatest(len(words) - 1, 2)) IF len(words) > 0]) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS partner
    FROM members AS one JOIN members AS other
      ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = member
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(member) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
