WITH worded AS (
    SELECT side, id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words
    FROM (SELECT 'document' AS side, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
),
shingles AS (
    SELECT side, id,
           unnest(list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]))
               AS shingle
    FROM worded WHERE len(words) > 0
),
items AS (SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE side = 'item'),
contained AS (
    SELECT shingles.id AS doc_id, count(*) / size AS share
    FROM shingles JOIN items USING (shingle) WHERE side = 'document'
    GROUP BY shingles.id, items.id, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
