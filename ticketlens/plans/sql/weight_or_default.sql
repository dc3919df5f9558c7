-- Missing human weight replaced by 1.
SELECT review_id, category_id, weight, coalesce(weight, 1.0) AS weight_or_default FROM manual_ratings
