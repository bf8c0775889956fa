-- Each queued message that ends in a real time, once.
SELECT DISTINCT message_id, left(message_body, -22) AS message,
       try_strptime(right(message_body, 19), '%Y-%m-%d %H:%M:%S') AS hit_time
FROM alert_queue
WHERE regexp_matches(message_body, ' @ \d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d$') AND year(hit_time) >= 1
