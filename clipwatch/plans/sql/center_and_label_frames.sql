SELECT label, source_id, frame_idx,
       features[1] - avg(features[1]) OVER own AS c0,
       features[2] - avg(features[2]) OVER own AS c1,
       features[3] - avg(features[3]) OVER own AS c2,
       features[4] - avg(features[4]) OVER own AS c3,
       features[5] - avg(features[5]) OVER own AS c4,
       features[6] - avg(features[6]) OVER own AS c5,
       features[7] - avg(features[7]) OVER own AS c6,
       features[8] - avg(features[8]) OVER own AS c7,
       features[9] - avg(features[9]) OVER own AS c8,
       features[10] - avg(features[10]) OVER own AS c9,
       features[11] - avg(features[11]) OVER own AS c10,
       features[12] - avg(features[12]) OVER own AS c11,
       features[13] - avg(features[13]) OVER own AS c12
FROM {usable_frames}
WINDOW own AS (PARTITION BY label, source_id)
