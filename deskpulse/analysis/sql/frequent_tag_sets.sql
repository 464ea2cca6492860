-- Frequent tag sets, grown one tag at a time.
WITH RECURSIVE baskets AS (
    SELECT list_distinct(tag_names) AS tags, count(*) OVER () AS n FROM support_conversations WHERE len(tags) > 0
), singles AS (
    SELECT tag, count(*) / n AS share FROM baskets, unnest(tags) used(tag) GROUP BY tag, n
), frequent AS (
    SELECT []::VARCHAR[] AS tag_set, 0::BIGINT AS nb_conversations, 0::BIGINT AS n, 1::DOUBLE AS expected
    UNION ALL
    SELECT list_append(f.tag_set, s.tag), count(*), b.n, f.expected * s.share
    FROM frequent f
    JOIN (SELECT *, unnest(tags) AS tag FROM baskets) b ON list_has_all(b.tags, f.tag_set)
    JOIN singles s ON s.tag = b.tag
    WHERE len(f.tag_set) = 0 OR s.tag > f.tag_set[-1]
    GROUP BY f.tag_set, f.expected, s.tag, s.share, b.n
    HAVING count(*) >= 3 AND 200 * count(*) >= b.n
)
SELECT tag_set, len(tag_set) AS set_size, nb_conversations, nb_conversations / n / expected AS lift
FROM frequent
WHERE set_size > 0
