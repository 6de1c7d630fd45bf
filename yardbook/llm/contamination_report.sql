WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id, text FROM documents
        UNION ALL BY NAME SELECT coalesce(item_id::VARCHAR, '') AS item_id, text FROM benchmark
    )
), items AS (
    SELECT item_id, words, least(len(words), 10) AS width FROM texts
    WHERE item_id IS NOT NULL AND len(words) > 0
), quotes AS (
    SELECT DISTINCT item_id, unnest([
        array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)
    ]) AS phrase
    FROM items
), phrases AS (
    SELECT doc_id, width, place, array_to_string(ahead[1:width], ' ') AS phrase
    FROM (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
            FROM texts WHERE item_id IS NULL
        )
    ) JOIN (SELECT DISTINCT width FROM items) ON width <= len(ahead)
), hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list(DISTINCT item_id)) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS hit
        FROM phrases JOIN quotes USING (phrase)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE item_id IS NULL
