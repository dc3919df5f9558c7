-- Automated and human reviews on a common key.
SELECT md5(concat_ws('-', coalesce(CAST(autoqa_review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS review_key, 'autoqa' AS review_source,
       autoqa_review_id AS source_review_id, payment_id, payment_token_id, external_ticket_id, timezone('UTC', created_at) AS created_at, team_id,
       reviewee_internal_id AS reviewee_id, timezone('UTC', updated_at) AS updated_at
FROM autoqa_reviews
UNION ALL
SELECT md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')), 'manual', CAST(review_id AS VARCHAR),
       payment_id, payment_token_id, conversation_external_id, timezone('UTC', created), team_id, reviewee_id, timezone('UTC', updated_at)
FROM manual_reviews
