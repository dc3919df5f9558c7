-- Rating and review keys of every rating row: MD5 of the parts joined by '-', nulls replaced.
SELECT 'autoqa' AS rating_source, autoqa_rating_id AS source_id,
       md5(concat_ws('-', coalesce(CAST(autoqa_rating_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS rating_key,
       md5(concat_ws('-', coalesce(CAST(autoqa_review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS review_key
FROM autoqa_ratings
UNION ALL
SELECT 'manual', concat_ws('_', CAST(review_id AS VARCHAR), CAST(category_id AS VARCHAR)),
       md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(category_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual')),
       md5(concat_ws('-', coalesce(CAST(review_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'manual'))
FROM manual_ratings
