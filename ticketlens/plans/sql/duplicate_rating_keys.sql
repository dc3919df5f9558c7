-- Rating keys held by more than one fact_ratings row.
WITH k AS (
  SELECT md5(concat_ws('-', coalesce(CAST(autoqa_rating_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS rating_key FROM autoqa_ratings
  UNION ALL
  SELECT md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(category_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')) FROM manual_ratings)
SELECT rating_key, count(*) AS n FROM k WHERE rating_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1
