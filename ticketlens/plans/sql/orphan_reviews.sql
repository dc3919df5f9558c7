-- Reviews whose ticket never appears among the snapshots.
SELECT DISTINCT review_source, source_review_id, external_ticket_id FROM (
  SELECT 'autoqa' AS review_source, autoqa_review_id AS source_review_id, external_ticket_id FROM autoqa_reviews
  UNION ALL
  SELECT 'manual', CAST(review_id AS VARCHAR), conversation_external_id FROM manual_reviews) u
WHERE external_ticket_id IS NOT NULL
  AND external_ticket_id NOT IN (SELECT external_ticket_id FROM ticket_snapshots WHERE external_ticket_id IS NOT NULL)
