-- The human sentinel 42 becomes null; automated scores stay as they are.
SELECT 'manual' AS rating_source, concat_ws('_', CAST(review_id AS VARCHAR), CAST(category_id AS VARCHAR)) AS source_rating_id,
       CAST(rating AS DOUBLE) AS raw_value, CAST(CASE WHEN rating = 42 THEN NULL ELSE rating END AS DOUBLE) AS value
FROM manual_ratings
UNION ALL
SELECT 'autoqa', autoqa_rating_id, score, score FROM autoqa_ratings
