-- Staged ticket snapshots without a ticket id.
SELECT payment_id, payment_token_id, external_ticket_id, timezone('UTC', conversation_created_at) AS conversation_created_at, conversation_created_at_date,
       channel, assignee_id, timezone('UTC', updated_at) AS updated_at, timezone('UTC', closed_at) AS closed_at, message_count, timezone('UTC', last_reply_at) AS last_reply_at, language, timezone('UTC', imported_at) AS imported_at,
       unique_public_agent_count, public_mean_character_count, public_mean_word_count, private_message_count,
       public_message_count, sentiment, is_closed, agent_most_public_messages, first_response_time,
       first_resolution_time_seconds, full_resolution_time_seconds, most_active_internal_user_id, timezone('UTC', deleted_at) AS deleted_at
FROM ticket_snapshots WHERE external_ticket_id IS NULL
