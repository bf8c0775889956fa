-- One row for every second that each recording covers.
WITH lengths AS (
    SELECT file_path, station, recorded_at,
           least((size_bytes - 44) // (2 * if(sample_rate > 0, sample_rate, 16000)),
                 if(segment_s > 0, segment_s, 57)) AS length_s
    FROM {catalog_recordings} LEFT JOIN recorders USING (station)
    WHERE recorded_at IS NOT NULL AND size_bytes IS NOT NULL
)
SELECT file_path, station, recorded_at + to_seconds(unnest(range(length_s))) AS moment
FROM lengths
