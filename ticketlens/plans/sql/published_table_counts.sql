-- Rows of each model table published for dev and prod.
SELECT 'dev' AS env, 'dev_model' AS database, 'dim_category' AS table_name, CAST((SELECT count(*) FROM (SELECT rating_category_id AS category_id FROM autoqa_ratings GROUP BY 1) a
                     FULL JOIN (SELECT category_id FROM manual_ratings GROUP BY 1) m ON a.category_id = m.category_id) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_model' AS database, 'fact_conversations' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT external_ticket_id FROM ticket_snapshots)) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_model' AS database, 'fact_reviews' AS table_name, CAST(((SELECT count(*) FROM autoqa_reviews) + (SELECT count(*) FROM manual_reviews)) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_model' AS database, 'fact_reviews_manual' AS table_name, CAST((SELECT count(*) FROM manual_reviews) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_model' AS database, 'fact_ratings' AS table_name, CAST(((SELECT count(*) FROM autoqa_ratings) + (SELECT count(*) FROM manual_ratings)) AS BIGINT) AS row_count
UNION ALL SELECT 'dev' AS env, 'dev_model' AS database, 'fact_rating_rootcause_autoqa' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT autoqa_rating_id, root_cause FROM autoqa_root_causes)) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'model' AS database, 'dim_category' AS table_name, CAST((SELECT count(*) FROM (SELECT rating_category_id AS category_id FROM autoqa_ratings GROUP BY 1) a
                     FULL JOIN (SELECT category_id FROM manual_ratings GROUP BY 1) m ON a.category_id = m.category_id) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'model' AS database, 'fact_conversations' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT external_ticket_id FROM ticket_snapshots)) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'model' AS database, 'fact_reviews' AS table_name, CAST(((SELECT count(*) FROM autoqa_reviews) + (SELECT count(*) FROM manual_reviews)) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'model' AS database, 'fact_reviews_manual' AS table_name, CAST((SELECT count(*) FROM manual_reviews) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'model' AS database, 'fact_ratings' AS table_name, CAST(((SELECT count(*) FROM autoqa_ratings) + (SELECT count(*) FROM manual_ratings)) AS BIGINT) AS row_count
UNION ALL SELECT 'prod' AS env, 'model' AS database, 'fact_rating_rootcause_autoqa' AS table_name, CAST((SELECT count(*) FROM (SELECT DISTINCT autoqa_rating_id, root_cause FROM autoqa_root_causes)) AS BIGINT) AS row_count
