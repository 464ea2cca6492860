-- The words of each document that lie in a ten-word window of a benchmark item.
WITH split AS (
    SELECT is_item, id, row_number() OVER () AS text_number, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), numbered AS (
    SELECT is_item, id, text_number, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), ahead AS (
    SELECT is_item, id, place, word,
        list(word) OVER (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM numbered
), phrases AS (
    SELECT id AS item_id, ten AS phrase FROM ahead WHERE is_item AND (len(ten) = 10 OR place = 1)
), stretches AS (
    SELECT id, place, ten[1:unnest((SELECT list(DISTINCT len(phrase)) FROM phrases))] AS phrase
    FROM ahead
    WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(place, place + len(phrase))) AS place
    FROM stretches JOIN phrases USING (phrase)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(place) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
