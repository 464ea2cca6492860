-- Inbound support volume, speed and satisfaction per weekday.
SELECT
    isodow(conversation_created_at) AS dow,
    ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][dow] AS jour,
    count(*) AS volume,
    round(1000 * count(*) FILTER (is_replied_under_5min) / volume) / 10 AS pct_under_5min,
    round(1000 * count(*) FILTER (is_csat_positive) / volume) / 10 AS pct_csat_positive
FROM inbound_support_conversations
GROUP BY dow
