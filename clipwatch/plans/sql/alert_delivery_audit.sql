WITH queued AS (
    SELECT message_id, count(*) AS deliveries, min(message_body) AS queued_body
    FROM alert_queue
    GROUP BY ALL
), archived AS (
    SELECT message_id, count(DISTINCT archived_at) AS archivings, min(archived_at) AS first_archived_at,
           min(message_body) AS archived_body
    FROM alert_archive
    GROUP BY ALL
), messages AS (
    SELECT *, if(deliveries IS NULL, archived_body, queued_body) AS body
    FROM queued FULL JOIN archived USING (message_id)
)
SELECT message_id,
       CASE WHEN archivings IS NULL THEN 'waiting' WHEN deliveries IS NULL THEN 'archived' ELSE 'undeleted' END AS status,
       coalesce(deliveries, 0) AS n_deliveries, coalesce(archivings, 0) AS n_archivings, first_archived_at,
       if(body IS NULL, NULL, nullif(min(message_id) OVER (PARTITION BY body), message_id)) AS duplicate_of
FROM messages
