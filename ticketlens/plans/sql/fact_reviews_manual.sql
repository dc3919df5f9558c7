-- Human reviews in full detail with the common review key.
SELECT md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')) AS review_key, review_id, payment_id,
       payment_token_id, timezone('UTC', created) AS created_at, team_id, reviewer_id, reviewee_id, comment_id, scorecard_id, scorecard_tag,
       score, timezone('UTC', updated_at) AS updated_at, updated_by, assignment_review, seen, disputed, review_time_seconds, assignment_name, timezone('UTC', imported_at) AS imported_at
FROM manual_reviews
