-- Automated percentage to whole points, rounded half away from zero.
SELECT autoqa_rating_id, score, rating_scale_score,
       CAST(CASE WHEN score * rating_scale_score >= 0 THEN floor(score * rating_scale_score / 100.0 + 0.5)
                 ELSE ceil(score * rating_scale_score / 100.0 - 0.5) END AS BIGINT) AS rating
FROM autoqa_ratings
