-- Greatest name per automated category.
SELECT rating_category_id AS category_id, max(rating_category_name) AS category_name FROM autoqa_ratings GROUP BY 1
