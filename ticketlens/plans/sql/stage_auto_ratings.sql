-- Staged automated ratings: eleven columns, category id and name renamed.
SELECT autoqa_review_id, autoqa_rating_id, payment_id, team_id, payment_token_id, external_ticket_id,
       rating_category_id AS category_id, rating_category_name AS category_name,
       rating_scale_score, score, reviewee_internal_id
FROM autoqa_ratings
