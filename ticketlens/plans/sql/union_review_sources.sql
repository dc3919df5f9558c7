-- Bag union of automated and human reviews.
SELECT 'autoqa' AS review_source, autoqa_review_id AS source_review_id, external_ticket_id, timezone('UTC', created_at) AS created_at FROM autoqa_reviews
UNION ALL
SELECT 'manual', CAST(review_id AS VARCHAR), conversation_external_id, timezone('UTC', created) FROM manual_reviews
