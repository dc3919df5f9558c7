-- Mean absolute automated-minus-human score per category over same-ticket pairs.
WITH a AS (SELECT external_ticket_id AS ticket, rating_category_id AS category_id, score AS x
            FROM (SELECT DISTINCT * FROM autoqa_ratings) WHERE score IS NOT NULL),
     m AS (SELECT v.conversation_external_id AS ticket, r.category_id, CAST(r.rating AS DOUBLE) * 100.0 / r.rating_max AS y
           FROM (SELECT DISTINCT * FROM manual_ratings) r JOIN (SELECT DISTINCT * FROM manual_reviews) v ON r.review_id = v.review_id
           WHERE r.rating IS NOT NULL AND r.rating <> 42 AND r.rating_max > 0),
     p AS (SELECT a.category_id, a.x, m.y FROM a JOIN m ON a.ticket = m.ticket AND a.category_id = m.category_id)
SELECT category_id, count(*) AS n_pairs, avg(abs(x - y)) AS mean_abs_diff FROM p GROUP BY 1
