WITH worded AS MATERIALIZED (
    SELECT
        is_item,
        id,
        row_number() OVER () AS text_no,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE is_item AND len(words) > 0
),
passages AS (
    SELECT is_item, id, text_no, place, size, words[place : place + size - 1] AS passage
    FROM worded, sizes, unnest(range(1, len(words) - size + 2)) AS places (place)
),
hits AS (
    SELECT doc.text_no, coalesce(item.id::VARCHAR, '') AS item_id,
           unnest(range(doc.place, doc.place + doc.size)) AS word_no
    FROM passages AS doc JOIN passages AS item USING (passage)
    WHERE item.is_item AND NOT doc.is_item
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    count(DISTINCT word_no) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (text_no)
WHERE NOT is_item
GROUP BY text_no, id, n_words
