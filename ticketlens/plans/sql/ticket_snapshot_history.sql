-- Validity intervals of each ticket's imported states.
WITH i AS (SELECT external_ticket_id, imported_at, count(*) AS snapshots, bool_or(coalesce(is_closed, false)) AS is_closed,
                  max(message_count) AS message_count
           FROM (SELECT DISTINCT * FROM ticket_snapshots WHERE external_ticket_id IS NOT NULL AND imported_at IS NOT NULL)
           GROUP BY 1, 2)
SELECT external_ticket_id, timezone('UTC', imported_at) AS valid_from,
       timezone('UTC', lead(imported_at) OVER (PARTITION BY external_ticket_id ORDER BY imported_at)) AS valid_to,
       snapshots, is_closed, message_count
FROM i
