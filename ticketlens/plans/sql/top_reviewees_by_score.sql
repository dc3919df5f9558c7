-- Three best agents per team by mean human score, at least five reviews.
WITH p AS (SELECT team_id, reviewee_id, count(DISTINCT review_id) AS reviews, avg(score) AS avg_score
           FROM (SELECT DISTINCT * FROM manual_reviews)
           WHERE team_id IS NOT NULL AND reviewee_id IS NOT NULL AND score IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY team_id ORDER BY avg_score DESC, reviewee_id ASC) AS INTEGER) AS rank
           FROM p WHERE reviews >= 5)
SELECT team_id, rank, reviewee_id, avg_score, reviews FROM r WHERE rank <= 3
