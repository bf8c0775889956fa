-- Each frame of a series (label 0) or signature (label 1) that holds 13 finite numbers, once.
SELECT DISTINCT *
FROM (
    SELECT 0 AS label, series_id AS source_id, frame_idx, features FROM feature_frames
    UNION ALL
    SELECT 1, signature_id, frame_idx, features FROM signature_frames
)
WHERE len(features) = 13 AND len([x FOR x IN features IF isfinite(x)]) = 13
