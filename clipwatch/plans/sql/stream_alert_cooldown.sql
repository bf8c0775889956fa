WITH RECURSIVE alerts AS {well_formed_alerts}, kept (message, kept_at) AS (
    SELECT message, min(hit_time) FROM alerts GROUP BY message
    UNION ALL
    SELECT message, min(hit_time)
    FROM kept JOIN alerts USING (message)
    WHERE hit_time >= kept_at + INTERVAL 60 SECOND
    GROUP BY message
)
SELECT min(message_id) FILTER (alerts.hit_time = kept_at) AS message_id, message, kept_at AS hit_time,
       count(*) - 1 AS n_suppressed
FROM kept JOIN alerts USING (message)
WHERE alerts.hit_time >= kept_at AND alerts.hit_time < kept_at + INTERVAL 60 SECOND
GROUP BY message, kept_at
