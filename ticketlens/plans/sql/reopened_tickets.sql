-- Tickets closed and later open again.
WITH i AS (SELECT external_ticket_id, imported_at, count(*) AS snapshots, bool_or(coalesce(is_closed, false)) AS is_closed,
                  max(message_count) AS message_count
           FROM (SELECT DISTINCT * FROM ticket_snapshots WHERE external_ticket_id IS NOT NULL AND imported_at IS NOT NULL)
           GROUP BY 1, 2),
     f AS (SELECT external_ticket_id, imported_at, is_closed,
                  lag(is_closed) OVER (PARTITION BY external_ticket_id ORDER BY imported_at) AS prev_closed FROM i)
SELECT external_ticket_id, count(*) AS reopen_count, timezone('UTC', max(imported_at)) AS last_reopened_at
FROM f WHERE prev_closed AND NOT is_closed GROUP BY 1
