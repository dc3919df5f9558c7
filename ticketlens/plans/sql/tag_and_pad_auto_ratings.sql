-- Staged automated ratings tagged with their source and padded with a null cause.
SELECT autoqa_review_id, autoqa_rating_id, payment_id, team_id, payment_token_id, external_ticket_id,
       rating_category_id AS category_id, rating_category_name AS category_name, rating_scale_score, score,
       reviewee_internal_id, 'autoqa' AS rating_source, CAST(NULL AS VARCHAR) AS cause
FROM autoqa_ratings
