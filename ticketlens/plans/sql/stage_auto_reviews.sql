-- Staged automated reviews: ten columns, reviewee renamed.
SELECT autoqa_review_id, payment_id, payment_token_id, external_ticket_id, timezone('UTC', created_at) AS created_at,
       timezone('UTC', conversation_created_at) AS conversation_created_at, conversation_created_date, team_id,
       reviewee_internal_id AS reviewee_id, timezone('UTC', updated_at) AS updated_at
FROM autoqa_reviews
