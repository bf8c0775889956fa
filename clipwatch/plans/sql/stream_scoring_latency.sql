WITH names AS {file_names}, uploads AS (
    SELECT station, recorded_at, min(modified_at) AS uploaded_at
    FROM audio_listing JOIN names USING (file_path)
    WHERE contains(file_path, 'wav')
    GROUP BY ALL
), results AS (
    SELECT station, recorded_at, count(*) AS n_results, min(modified_at) AS first_scored_at
    FROM result_files JOIN names USING (file_path)
    WHERE contains(split_part(file_path, '/', -1), 'csv')
    GROUP BY ALL
)
SELECT station, recorded_at, uploaded_at, coalesce(n_results, 0) AS n_results, first_scored_at,
       epoch(first_scored_at - uploaded_at) AS latency_s
FROM uploads LEFT JOIN results USING (station, recorded_at)
