WITH RECURSIVE lowered AS (
    SELECT doc_id, list_transform(
        words, lambda word: translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    ) AS words
    FROM ${document_words}
),
trigrams AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        generate_series(1, greatest(len(words) - 2, 1)), lambda start: array_to_string(words[start:start + 2], ' ')
    )) AS trigram
    FROM lowered
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(trigram) AS n_shingles FROM documents LEFT JOIN trigrams USING (doc_id) GROUP BY doc_id
),
links AS MATERIALIZED (
    SELECT source, target
    FROM (
        SELECT a.doc_id AS source, b.doc_id AS target, count(*) AS common
        FROM trigrams a JOIN trigrams b USING (trigram)
        WHERE a.doc_id <> b.doc_id
        GROUP BY ALL
    )
    JOIN sizes a ON a.doc_id = source
    JOIN sizes b ON b.doc_id = target
    WHERE 100 * common >= 90 * (a.n_shingles + b.n_shingles - common)
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON other = source
)
SELECT doc_id, n_shingles, min(other) AS component_id, (SELECT count(*) FROM links WHERE source = doc_id) AS n_links
FROM reached JOIN sizes USING (doc_id)
GROUP BY doc_id, n_shingles
