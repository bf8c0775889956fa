WITH delivered AS (
    SELECT series_id, count(*) AS n_rows, count(DISTINCT frame_idx) AS n_distinct
    FROM feature_frames
    GROUP BY ALL
), usable AS (
    SELECT source_id AS series_id, count(*) AS n, min(frame_idx) AS first_idx, max(frame_idx) AS last_idx
    FROM {usable_frames}
    WHERE label = 0
    GROUP BY ALL
)
SELECT series_id, n_rows, coalesce(n, 0) AS n_frames, n_distinct - n_frames AS n_unusable, first_idx, last_idx,
       last_idx - first_idx + 1 - n AS n_missing
FROM delivered LEFT JOIN usable USING (series_id)
