-- The ten declared key checks with failure counts.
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
  FROM manual_ratings),
     rv AS (SELECT md5(concat_ws('-', coalesce(CAST(autoqa_review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS review_key FROM autoqa_reviews
            UNION ALL SELECT md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')) FROM manual_reviews),
     rm AS (SELECT md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')) AS review_key FROM manual_reviews),
     rc AS (SELECT md5(concat_ws('-', coalesce(CAST(autoqa_rating_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(root_cause AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS k
            FROM (SELECT DISTINCT autoqa_rating_id, root_cause FROM autoqa_root_causes)),
     fc AS (SELECT DISTINCT external_ticket_id FROM ticket_snapshots),
     c AS (
       SELECT 1 AS o, 'fact_reviews' AS model, 'review_key' AS column_name, 'unique' AS check_name,
              (SELECT count(*) FROM (SELECT review_key FROM rv WHERE review_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
       UNION ALL SELECT 2, 'fact_reviews', 'review_key', 'not_null', (SELECT count(*) FROM rv WHERE review_key IS NULL)
       UNION ALL SELECT 3, 'fact_reviews_manual', 'review_key', 'unique',
              (SELECT count(*) FROM (SELECT review_key FROM rm WHERE review_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
       UNION ALL SELECT 4, 'fact_reviews_manual', 'review_key', 'not_null', (SELECT count(*) FROM rm WHERE review_key IS NULL)
       UNION ALL SELECT 5, 'fact_ratings', 'rating_key', 'unique',
              (SELECT count(*) FROM (SELECT rating_key FROM fr WHERE rating_key IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
       UNION ALL SELECT 6, 'fact_ratings', 'rating_key', 'not_null', (SELECT count(*) FROM fr WHERE rating_key IS NULL)
       UNION ALL SELECT 7, 'fact_rating_rootcause_autoqa', 'autoqa_rootcause_key', 'unique',
              (SELECT count(*) FROM (SELECT k FROM rc WHERE k IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
       UNION ALL SELECT 8, 'fact_rating_rootcause_autoqa', 'autoqa_rootcause_key', 'not_null', (SELECT count(*) FROM rc WHERE k IS NULL)
       UNION ALL SELECT 9, 'fact_conversations', 'external_ticket_id', 'unique', 0
       UNION ALL SELECT 10, 'fact_conversations', 'external_ticket_id', 'not_null',
              (SELECT count(*) FROM fc WHERE external_ticket_id IS NULL))
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM c ORDER BY o
