SELECT try_cast(round(try_cast(feedback ->> 'rating' AS DOUBLE)) AS INTEGER) AS stars, count(*) AS n_rows
FROM delivered_ratings
GROUP BY ALL
