-- Where the three exact license phrases begin in each document.
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS four
    FROM numbered
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN four = ['under', 'the', 'mit', 'license'] THEN 'mit'
        WHEN four = ['apache', 'license', 'version', '2'] THEN 'apache-2'
        WHEN four[1:3] = ['cc', 'by', 'nc'] THEN 'cc-by-nc' END AS label
    FROM ahead
    WHERE label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN labelled USING (doc_id)
GROUP BY doc_id
