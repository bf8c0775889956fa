SELECT file_path, size_bytes, modified_at, station, recorded_at,
       station || '/' || station || strftime(recorded_at, '_%Y-%m-%d_%H-%M-%S.wav') AS canonical_path
FROM audio_listing LEFT JOIN {file_names} USING (file_path)
WHERE contains(file_path, 'wav')
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, size_bytes DESC NULLS LAST) = 1
