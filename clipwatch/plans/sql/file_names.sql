-- The station and start time in every validly named path.
WITH pieces AS (
    SELECT file_path, string_split(split_part(split_part(file_path, '/', -1), '.', 1), '_') AS piece
    FROM (SELECT file_path FROM audio_listing UNION SELECT file_path FROM result_files)
), numbers AS (
    SELECT file_path, piece[1] AS station,
           try_cast(string_split(piece[2], '-')[1:3] || string_split(piece[3], '-')[1:3] AS INTEGER[]) AS n
    FROM pieces
    WHERE regexp_full_match(piece[2], '[0-9]+(-[0-9]+){2,}') AND regexp_full_match(piece[3], '[0-9]+(-[0-9]+){2,}')
)
SELECT file_path, station, try(make_timestamp(n[1], n[2], n[3], n[4], n[5], n[6])) AS recorded_at
FROM numbers
WHERE n[1] BETWEEN 1 AND 9999 AND n[4] < 24 AND n[5] < 60 AND n[6] < 60 AND recorded_at IS NOT NULL
