WITH chunks AS (
    SELECT DISTINCT chunk_id, station, chunk_ts, epoch(received_at - chunk_ts) AS delay_s
    FROM stream_chunks
), marked AS (
    SELECT *, chunk_ts > lag(chunk_ts) OVER (PARTITION BY station ORDER BY chunk_ts) + INTERVAL 1 SECOND AS resumes
    FROM chunks
), numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY station ORDER BY chunk_ts) AS session
    FROM marked
)
SELECT station, min(chunk_ts) AS first_ts, max(chunk_ts) AS last_ts, count(*) AS n_chunks,
       count(*) FILTER (delay_s > 5) AS n_late, max(delay_s) AS max_delay_s
FROM numbered
GROUP BY station, session
