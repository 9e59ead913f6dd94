-- The words of each document that lie in 13 consecutive words of a benchmark item, or in all of a shorter item.
WITH split AS (
    SELECT
        is_item, id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark UNION ALL SELECT false, doc_id, text FROM documents
    )
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
), windows AS (
    SELECT id AS item_id, run FROM ahead WHERE is_item AND (len(run) = 13 OR place = 1)
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM ahead
    JOIN (SELECT DISTINCT len(run) AS width FROM windows) ON len(ahead.run) >= width
    JOIN windows ON windows.run = ahead.run[:width]
    WHERE NOT is_item
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY doc_id, n_words
