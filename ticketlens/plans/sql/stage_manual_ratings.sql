-- Staged human ratings: the not-applicable rating 42 becomes null.
SELECT payment_id, team_id, review_id, category_id, CASE WHEN rating = 42 THEN NULL ELSE rating END AS rating,
       cause, rating_max, weight, critical, category_name
FROM manual_ratings
