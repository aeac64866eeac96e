WITH texts AS MATERIALIZED (
    SELECT * EXCLUDE (text),
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                        'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, NULL AS doc_id, item_id::VARCHAR AS item_id, text FROM benchmark
          UNION ALL SELECT false, doc_id, NULL, text FROM documents)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[n:n + 9], ' ')
                   FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT doc_id, width, unnest(range(1, len(words) + 1)) AS first_word,
           unnest([array_to_string(words[n:n + width - 1], ' ')
                   FOR n IN range(1, len(words) + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first_word, first_word + width)) AS word
          FROM runs JOIN windows USING (phrase, width))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
WHERE NOT is_item
