-- Distinct (rating, cause) pairs keyed to link with fact_ratings.
SELECT md5(concat_ws('-', coalesce(CAST(autoqa_rating_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), coalesce(CAST(root_cause AS VARCHAR), '_dbt_utils_surrogate_key_null_'))) AS autoqa_rootcause_key,
       md5(concat_ws('-', coalesce(CAST(autoqa_rating_id AS VARCHAR), '_dbt_utils_surrogate_key_null_'), 'autoqa')) AS rating_key, root_cause
FROM (SELECT DISTINCT autoqa_rating_id, root_cause FROM autoqa_root_causes)
