-- One row for each number in the usable frames of the series.
SELECT source_id AS series_id, frame_idx, (generate_subscripts(features, 1) - 1)::INTEGER AS dim, unnest(features) AS x
FROM {usable_frames}
WHERE label = 0
