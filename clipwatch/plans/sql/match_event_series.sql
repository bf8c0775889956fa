WITH steps AS (
    SELECT event_type, value, value - avg(value) OVER (PARTITION BY event_type) AS x,
           row_number() OVER (PARTITION BY event_type ORDER BY ts, event_id, value) - 1 AS i
    FROM events
    WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
), pattern AS (
    SELECT i - 50 AS j, (value - avg(value) OVER ()) / count(*) OVER () AS weight
    FROM steps
    WHERE event_type = 'purchase' AND i BETWEEN 50 AND 81
), scores AS (
    SELECT event_type, i - j AS lag, round(sum(x * weight), 4) AS score
    FROM steps, pattern
    GROUP BY ALL
), peaks AS (
    SELECT *, floor(lag / 60)::BIGINT AS minute
    FROM scores
    QUALIFY row_number() OVER (PARTITION BY event_type, minute ORDER BY score DESC, lag) = 1
)
SELECT event_type, (row_number() OVER (PARTITION BY event_type ORDER BY score DESC, lag))::INTEGER AS rank,
       lag, minute, score, score > 1000 AS is_alert
FROM peaks
QUALIFY rank <= 20
