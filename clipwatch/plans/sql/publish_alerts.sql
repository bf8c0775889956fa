SELECT DISTINCT message_id, sent_at, message_body, left(message_body, -3) AS published_text
FROM alert_queue ANTI JOIN alert_archive USING (message_id)
