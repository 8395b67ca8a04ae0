WITH texts AS (
    SELECT id, is_item,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), phrases AS (
    SELECT CAST(id AS VARCHAR) AS item_id, size, words[place:place + size - 1] AS phrase
    FROM (
        SELECT id, words, least(len(words), 13) AS size, unnest(range(1, greatest(len(words) - 11, 2))) AS place
        FROM texts WHERE is_item AND len(words) > 0
    )
), windows AS (
    SELECT id, place, words[place:place + size - 1] AS phrase
    FROM (
        SELECT id, words, size, unnest(range(1, len(words) - size + 2)) AS place
        FROM texts, (SELECT DISTINCT size FROM phrases) WHERE NOT is_item
    )
), hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
    FROM (SELECT id, item_id, unnest(range(place, place + size)) AS word FROM windows JOIN phrases USING (phrase))
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
