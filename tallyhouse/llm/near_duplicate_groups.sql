WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT doc_id,
           unnest(list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]))
               AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS a, other.doc_id AS b FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY a, b, one.size, other.size HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON member = a
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(member) AS component_id, min(member) = doc_id AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id, size
