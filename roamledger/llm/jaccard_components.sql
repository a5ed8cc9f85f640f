WITH RECURSIVE worded AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingled AS (
    SELECT doc_id,
        list_distinct([
            array_to_string(words[start:start + 2], ' ')
            FOR start IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
        ]) AS shingles
    FROM worded
),
posting AS MATERIALIZED (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
link AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM posting AS one JOIN posting AS other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN link ON link.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reach WHERE reach.doc_id = shingled.doc_id) AS component_id,
    (SELECT count(*) FROM link WHERE link.doc_id = shingled.doc_id) AS n_links
FROM shingled
