-- Monthly human review volume, mean score and disputes per team.
SELECT team_id, CAST(date_trunc('month', timezone('UTC', created)) AS DATE) AS month,
       count(DISTINCT review_id) AS reviews, avg(score) AS avg_score,
       count(DISTINCT CASE WHEN disputed THEN review_id END) AS disputed_reviews
FROM (SELECT DISTINCT * FROM manual_reviews)
GROUP BY 1, 2
