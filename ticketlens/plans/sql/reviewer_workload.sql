-- Monthly workload per reviewer.
SELECT reviewer_id, CAST(date_trunc('month', timezone('UTC', created)) AS DATE) AS month,
       count(DISTINCT review_id) AS reviews, CAST(coalesce(sum(review_time_seconds), 0) AS BIGINT) AS review_time_total,
       count(DISTINCT CASE WHEN disputed THEN review_id END) AS disputed_reviews
FROM (SELECT DISTINCT * FROM manual_reviews)
GROUP BY 1, 2
