-- Ratings per category carrying each root cause.
SELECT r.category_id, c.root_cause, count(DISTINCT c.autoqa_rating_id) AS n_ratings
FROM (SELECT DISTINCT autoqa_rating_id, root_cause FROM autoqa_root_causes) c
JOIN (SELECT DISTINCT autoqa_rating_id, rating_category_id AS category_id FROM autoqa_ratings) r
  ON c.autoqa_rating_id = r.autoqa_rating_id
GROUP BY 1, 2
