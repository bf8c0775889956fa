WITH steps AS (
    SELECT station, moment + INTERVAL 1 SECOND AS gap_start,
           lead(moment) OVER (PARTITION BY station ORDER BY moment) AS gap_end
    FROM {covered_seconds}
)
SELECT *, date_diff('second', gap_start, gap_end) AS gap_s
FROM steps
WHERE gap_end > gap_start
