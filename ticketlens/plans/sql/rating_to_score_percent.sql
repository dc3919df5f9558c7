-- Human points to a percentage of the scale maximum.
SELECT review_id, category_id, CASE WHEN rating = 42 THEN NULL ELSE rating END AS rating, rating_max,
       CASE WHEN rating IS NULL OR rating = 42 THEN NULL ELSE CAST(rating AS DOUBLE) * 100.0 / rating_max END AS score
FROM manual_ratings
