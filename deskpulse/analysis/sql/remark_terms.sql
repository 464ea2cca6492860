-- The words of rating remarks, and their lean towards negative ratings.
WITH remarks AS (
    SELECT
        csat_rating,
        list_distinct(regexp_extract_all(lower(nfc_normalize(csat_remark)), '[\p{L}\p{M}\p{Nd}]+')) AS terms,
        count(*) FILTER (csat_rating <= 2) OVER () AS negatives,
        count(*) FILTER (csat_rating >= 4) OVER () AS positives
    FROM stg_conversations
    WHERE csat_remark IS NOT NULL AND csat_rating IS NOT NULL
)
SELECT
    term, count(*) AS nb_remarks,
    count(*) FILTER (csat_rating <= 2) AS nb_negative,
    count(*) FILTER (csat_rating >= 4) AS nb_positive,
    ((nb_negative + 1) / (negatives + 2)) / ((nb_positive + 1) / (positives + 2)) AS negative_lift
FROM remarks, unnest(terms) found(term)
GROUP BY term, negatives, positives
HAVING nb_remarks >= 2
