-- Automated reviews per workspace and UTC day of creation; a review without a time has no window.
SELECT payment_id, CAST(date_trunc('day', timezone('UTC', created_at)) AS TIMESTAMP) AS window_start, count(*) AS reviews
FROM autoqa_reviews WHERE created_at IS NOT NULL GROUP BY 1, 2
