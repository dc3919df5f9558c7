-- Rating points histogram per source and category.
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
  FROM manual_ratings)
SELECT rating_source, category_id, rating, count(*) AS n FROM fr GROUP BY 1, 2, 3
