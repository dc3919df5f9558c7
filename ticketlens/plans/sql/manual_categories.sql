-- Greatest name and greatest weight per human category, separately.
SELECT category_id, max(category_name) AS category_name, max(weight) AS category_weight FROM manual_ratings GROUP BY 1
