-- Category dimension: automated name first, human weight or 1.
WITH a AS (SELECT rating_category_id AS category_id, max(rating_category_name) AS auto_name FROM autoqa_ratings GROUP BY 1),
     m AS (SELECT category_id, max(category_name) AS manual_name, max(weight) AS category_weight FROM manual_ratings GROUP BY 1)
SELECT coalesce(a.category_id, m.category_id) AS category_id, coalesce(a.auto_name, m.manual_name) AS category_name,
       coalesce(m.category_weight, 1.0) AS category_weight
FROM a FULL JOIN m ON a.category_id = m.category_id
