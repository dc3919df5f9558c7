-- Rows of each staging view published for dev and prod.
SELECT 'dev' AS env, 'dev_stg' AS database, 'stg__autoqa_ratings' AS view_name, CAST((SELECT count(*) FROM autoqa_ratings) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_stg' AS database, 'stg__autoqa_reviews' AS view_name, CAST((SELECT count(*) FROM autoqa_reviews) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_stg' AS database, 'stg__autoqa_root_cause' AS view_name, CAST((SELECT count(*) FROM autoqa_root_causes) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_stg' AS database, 'stg__conversations' AS view_name, CAST((SELECT count(*) FROM ticket_snapshots) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_stg' AS database, 'stg__manual_rating' AS view_name, CAST((SELECT count(*) FROM manual_ratings) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_stg' AS database, 'stg__manual_reviews' AS view_name, CAST((SELECT count(*) FROM manual_reviews) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'stg' AS database, 'stg__autoqa_ratings' AS view_name, CAST((SELECT count(*) FROM autoqa_ratings) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'stg' AS database, 'stg__autoqa_reviews' AS view_name, CAST((SELECT count(*) FROM autoqa_reviews) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'stg' AS database, 'stg__autoqa_root_cause' AS view_name, CAST((SELECT count(*) FROM autoqa_root_causes) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'stg' AS database, 'stg__conversations' AS view_name, CAST((SELECT count(*) FROM ticket_snapshots) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'stg' AS database, 'stg__manual_rating' AS view_name, CAST((SELECT count(*) FROM manual_ratings) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'stg' AS database, 'stg__manual_reviews' AS view_name, CAST((SELECT count(*) FROM manual_reviews) AS BIGINT) AS row_count
