WITH depths AS (
    SELECT *, count(*) OVER (PARTITION BY station, moment) AS depth
    FROM {covered_seconds}
)
SELECT station, moment::DATE AS day, count(DISTINCT file_path) AS n_recordings,
       count(DISTINCT moment) AS covered_s, count(DISTINCT moment) FILTER (depth > 1) AS overlap_s
FROM depths
GROUP BY ALL
