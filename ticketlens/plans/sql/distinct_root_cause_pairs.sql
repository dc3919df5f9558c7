-- Distinct (rating, cause) pairs.
SELECT DISTINCT autoqa_rating_id, root_cause FROM autoqa_root_causes
