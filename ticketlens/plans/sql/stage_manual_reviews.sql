-- Staged human reviews: 21 columns, creation time and ticket id renamed.
SELECT review_id, payment_id, payment_token_id, timezone('UTC', created) AS created_at, conversation_created_date,
       conversation_external_id AS external_ticket_id, team_id, reviewer_id, reviewee_id, comment_id,
       scorecard_id, scorecard_tag, score, timezone('UTC', updated_at) AS updated_at, updated_by, assignment_review, seen, disputed,
       review_time_seconds, assignment_name, timezone('UTC', imported_at) AS imported_at
FROM manual_reviews
