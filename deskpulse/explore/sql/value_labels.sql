SELECT MAP {1: 'terrible', 2: 'bad', 3: 'fair', 4: 'good', 5: 'great'}[csat_rating] AS verdict, count(*) AS volume
FROM stg_conversations
GROUP BY ALL
