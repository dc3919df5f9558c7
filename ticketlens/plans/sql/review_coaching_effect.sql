WITH dates AS (
  SELECT autoqa_review_id, min(created_at) AS at FROM autoqa_reviews WHERE created_at IS NOT NULL GROUP BY 1
), scores AS (
  SELECT r.reviewee_internal_id AS agent, d.at, r.score
  FROM (SELECT DISTINCT * FROM autoqa_ratings WHERE score IS NOT NULL AND reviewee_internal_id IS NOT NULL) r
  JOIN dates d USING (autoqa_review_id)
), reviews AS (
  SELECT DISTINCT review_id, reviewee_id, created FROM manual_reviews
  WHERE review_id IS NOT NULL AND reviewee_id IS NOT NULL AND created IS NOT NULL
)
SELECT v.review_id, v.reviewee_id, v.created AS created_at,
  count(s.score) FILTER (WHERE s.at < v.created) AS ratings_before,
  sum(s.score::DECIMAL(28, 15)) FILTER (WHERE s.at < v.created)::DOUBLE
    / nullif(count(s.score) FILTER (WHERE s.at < v.created), 0) AS score_before,
  count(s.score) FILTER (WHERE s.at > v.created) AS ratings_after,
  sum(s.score::DECIMAL(28, 15)) FILTER (WHERE s.at > v.created)::DOUBLE
    / nullif(count(s.score) FILTER (WHERE s.at > v.created), 0) AS score_after
FROM reviews v LEFT JOIN scores s
  ON s.agent = v.reviewee_id AND s.at BETWEEN v.created - INTERVAL 720 HOUR AND v.created + INTERVAL 720 HOUR
GROUP BY 1, 2, 3
