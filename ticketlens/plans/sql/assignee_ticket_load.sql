-- Current open, closed and deleted tickets per assigned agent.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY external_ticket_id ORDER BY imported_at DESC NULLS LAST, updated_at DESC NULLS LAST, payment_id DESC NULLS LAST, payment_token_id DESC NULLS LAST, external_ticket_id DESC NULLS LAST, conversation_created_at DESC NULLS LAST, conversation_created_at_date DESC NULLS LAST, channel DESC NULLS LAST, assignee_id DESC NULLS LAST, updated_at DESC NULLS LAST, closed_at DESC NULLS LAST, message_count DESC NULLS LAST, last_reply_at DESC NULLS LAST, language DESC NULLS LAST, imported_at DESC NULLS LAST, unique_public_agent_count DESC NULLS LAST, public_mean_character_count DESC NULLS LAST, public_mean_word_count DESC NULLS LAST, private_message_count DESC NULLS LAST, public_message_count DESC NULLS LAST, sentiment DESC NULLS LAST, is_closed DESC NULLS LAST, agent_most_public_messages DESC NULLS LAST, first_response_time DESC NULLS LAST, first_resolution_time_seconds DESC NULLS LAST, full_resolution_time_seconds DESC NULLS LAST, most_active_internal_user_id DESC NULLS LAST, deleted_at DESC NULLS LAST) AS rn
    FROM ticket_snapshots) WHERE rn = 1)
SELECT assignee_id,
       count(CASE WHEN deleted_at IS NULL AND NOT coalesce(is_closed, false) THEN 1 END) AS open_tickets,
       count(CASE WHEN deleted_at IS NULL AND is_closed THEN 1 END) AS closed_tickets,
       count(CASE WHEN deleted_at IS NOT NULL THEN 1 END) AS deleted_tickets,
       avg(message_count) AS avg_messages
FROM latest GROUP BY 1
