-- Ratings with their category and review columns.
WITH fr AS (
  SELECT md5(concat_ws('-', coalesce(CAST(autoqa_rating_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS rating_key,
         md5(concat_ws('-', coalesce(CAST(autoqa_review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS review_key,
         'autoqa' AS rating_source, team_id, rating_category_id AS category_id,
         CAST(CASE WHEN score * rating_scale_score >= 0 THEN floor(score * rating_scale_score / 100.0 + 0.5)
                   ELSE ceil(score * rating_scale_score / 100.0 - 0.5) END AS BIGINT) AS rating, score
  FROM autoqa_ratings
  UNION ALL
  SELECT md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(category_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')),
         md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')), 'manual', team_id, category_id,
         CASE WHEN rating = 42 THEN NULL ELSE rating END,
         CASE WHEN rating IS NULL OR rating = 42 THEN NULL ELSE CAST(rating AS DOUBLE) * 100.0 / rating_max END
  FROM manual_ratings), dc AS (
  SELECT coalesce(a.category_id, m.category_id) AS category_id, coalesce(a.auto_name, m.manual_name) AS category_name,
         coalesce(m.category_weight, 1.0) AS category_weight
  FROM (SELECT rating_category_id AS category_id, max(rating_category_name) AS auto_name FROM autoqa_ratings GROUP BY 1) a
  FULL JOIN (SELECT category_id, max(category_name) AS manual_name, max(weight) AS category_weight FROM manual_ratings GROUP BY 1) m
  ON a.category_id = m.category_id), fv AS (
  SELECT md5(concat_ws('-', coalesce(CAST(autoqa_review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS review_key, external_ticket_id,
         created_at, reviewee_internal_id AS reviewee_id FROM autoqa_reviews
  UNION ALL
  SELECT md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')), conversation_external_id, created, reviewee_id
  FROM manual_reviews)
SELECT fr.rating_key, fr.rating_source, fr.category_id, dc.category_name, dc.category_weight, fr.rating, fr.score,
       timezone('UTC', fv.created_at) AS review_created_at, fv.reviewee_id, fv.external_ticket_id
FROM fr LEFT JOIN dc ON fr.category_id = dc.category_id LEFT JOIN fv ON fr.review_key = fv.review_key
