-- Integer review id as decimal text.
SELECT review_id, CAST(review_id AS VARCHAR) AS source_review_id FROM manual_reviews
