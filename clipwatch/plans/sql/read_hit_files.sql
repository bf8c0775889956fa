WITH files AS (
    SELECT file_path, station, recorded_at, string_split(csv_text, chr(10)) AS lines
    FROM result_files JOIN {file_names} USING (file_path)
    WHERE contains(split_part(file_path, '/', -1), 'csv')
), numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
    FROM files
), fields AS (
    SELECT *, [trim(field, E' \t\r') FOR field IN string_split(line, ',')[2:4]] AS texts
    FROM numbered
    WHERE trim(line, E' \t\r') != ''
), numbers AS (
    SELECT *, [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), try_cast(t AS DOUBLE), NULL)
               FOR t IN texts] AS n
    FROM fields
)
SELECT file_path, line_no, station, recorded_at,
       coalesce(abs(n[1]) < 1e6 AND n[1] = floor(n[1]) AND abs(n[2]) < 1e6 AND isfinite(n[3]), false) AS valid,
       if(valid, n[1], NULL)::BIGINT AS minute, if(valid, n[2], NULL) AS second, if(valid, n[3], NULL) AS score
FROM numbers
